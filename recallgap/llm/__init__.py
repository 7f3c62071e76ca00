"""Training data preparation for language models: filtering, deduplication, search and tokenization.

Nothing else in the library depends on this package. `queries` applies each operator to a data
folder with its production parameters.
"""
