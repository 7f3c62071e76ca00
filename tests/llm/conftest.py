from hypothesis import settings

# Disable the deadline: the first call imports and warms up Arrow, which exceeds the default.
settings.register_profile("unhurried", deadline=None)
settings.load_profile("unhurried")
