"""Detect licence notices in pure Spark SQL, using a positional index of their rarest words.

For each template, the index stores the words with the highest inverse document frequency (IDF) in
its most distinctive key phrase, along with their offsets. Document words are joined to this index.
Each hit implies a start position for the phrase, and a template becomes a candidate when all its
postings imply the same start. Only then are its key phrases verified against the surrounding words.

Texts are read once and never shuffled; the shuffle carries one row per document and one per hit.
"""

import json
import re
from collections import Counter
from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallgap.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate

# Matches runs of digits, letters and non-ASCII characters in lower-cased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_PER_TEMPLATE = 3
# Words that are common in ordinary text, even if few templates contain them.
_STOP_WORDS = frozenset(
    "a all and any are as at by in is it not of or that the this to with".split()
)
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _compile_templates(templates: Sequence[LicenseTemplate]) -> list[dict]:
    """Compute the IDF word weights, key phrases and postings of each template."""
    doc_freq = Counter(
        word for template in templates for word in set(_tokenize(template.text))
    )
    doc_freq.update({word: 10 * len(templates) for word in _STOP_WORDS})
    idf = {word: log(1 + len(templates) / count) for word, count in doc_freq.items()}
    compiled = []
    for template_id, (label, text, base) in enumerate(templates):
        phrases = {
            len(_tokenize(text[: phrase.start()])): _tokenize(phrase[1])
            for phrase in re.finditer(r"\{(.*?)\}", text)
        }
        if not phrases or not all(phrases.values()):
            raise ValueError(
                f"a template of {label} needs key phrases with words in braces"
            )
        lead_start = max(phrases, key=lambda start: sum(map(idf.get, phrases[start])))
        lead_postings = list(enumerate(phrases[lead_start]))
        candidates = [
            posting for posting in lead_postings if posting[1] not in _STOP_WORDS
        ] or lead_postings
        rarest = sorted(candidates, key=lambda posting: -idf[posting[1]])[
            :_POSTINGS_PER_TEMPLATE
        ]
        words = _tokenize(text)
        compiled.append(
            {
                "template": template_id,
                "label": label,
                "base": base,
                "before": lead_start,
                "after": len(words) - lead_start,
                "lead": " ".join(phrases[lead_start]),
                "phrases": [" ".join(phrase) for phrase in phrases.values()],
                "weights": [
                    {"word": word, "idf": idf[word]} for word in sorted(set(words))
                ],
                "postings": [
                    {"word": word, "offset": offset} for offset, word in rarest
                ],
            }
        )
    return compiled


def build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build one row per template. The size is independent of the corpus, so it can be broadcast."""
    schema = """array<struct<
        template: int, label: string, base: boolean, before: int, after: int, lead: string,
        phrases: array<string>, weights: array<struct<word: string, idf: double>>,
        postings: array<struct<word: string, offset: int>>>>"""
    rows = F.from_json(F.lit(json.dumps(_compile_templates(templates))), schema)
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _words(text: Column) -> Column:
    """Split text into lower-cased words.

    The Kelvin sign is replaced first: it is the only character for which Unicode lower-casing would
    produce different matches from lower-casing A-Z alone.
    """
    sanitized = F.replace(
        F.coalesce(text, F.lit("")), F.lit("\N{KELVIN SIGN}"), F.lit("�")
    )
    return F.regexp_extract_all(F.lower(sanitized), F.lit(WORD_PATTERN), 0)


def _match_postings(docs: DataFrame, index: DataFrame, slack: int) -> DataFrame:
    """Return one row per match of a document word to a posting, and at least one per document.

    Context words are attached only to hits on a template's rarest word.
    """
    postings = index.select(
        "template",
        "before",
        "after",
        F.posexplode("postings").alias("rarity", "posting"),
    ).select("template", "before", "after", "rarity", "posting.*")
    start = F.col("place") - F.col("offset")
    context_start = F.greatest(start - F.col("before") - slack, F.lit(0))

    def extract_context(offset: Column, length: Column) -> Column:
        words = F.array_join(F.slice("words", offset + 1, length), " ")
        return F.when((F.col("rarity") == 0) & (start >= 0), words)

    return (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            _words(F.col("text")).alias("words"),
        )
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .join(F.broadcast(postings), "word", "left")
        .where("template IS NOT NULL OR place IS NULL OR place = 0")
        .select(
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            "template",
            start.cast("long").alias("start"),
            F.expr("shiftleft(1, rarity)").alias("posting_bit"),
            extract_context(context_start, start - context_start).alias("preceding"),
            extract_context(start, F.col("after") + slack).alias("following"),
        )
    )


def _join_with_padding(*words: Column | str) -> Column:
    return F.concat(F.lit(" "), F.concat_ws(" ", *words), F.lit(" "))


def _score_positions(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Group hits by implied start position and add a `score` where the template is verified."""
    candidates = hits.groupBy(*_DOCUMENT_COLUMNS, "template", "start").agg(
        F.bit_count(F.bit_or("posting_bit")).alias("agreeing"),
        _join_with_padding(F.max("following")).alias("following"),
        _join_with_padding(F.max("preceding"), F.max("following")).alias("around"),
    )
    context = F.col("around")
    is_verified = (
        (F.col("agreeing") == F.size("postings"))
        & F.col("following").startswith(_join_with_padding("lead"))
        & F.forall(
            "phrases", lambda phrase: context.contains(_join_with_padding(phrase))
        )
    )

    def sum_idf(weights: Column | str) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight["idf"])

    matched_weights = F.filter(
        "weights", lambda weight: context.contains(_join_with_padding(weight["word"]))
    )
    return candidates.join(F.broadcast(index), "template", "left").withColumn(
        "score", F.when(is_verified, sum_idf(matched_weights) / sum_idf("weights"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    slack: int = 4,
) -> DataFrame:
    """Scan the full `text` of each `doc_id` for licence notices.

    A template matches when all its key phrases occur within the template's span, extended by `slack`
    words on each side. The score is the IDF-weighted fraction of the template's words found there.

    Returns `n_words`; `n_base`, `first_word`, `last_word` and `base_labels` for base template
    matches; all `labels`; the highest `score`, or 0; and `notices`, each with its start, label and
    score. Labels are deduplicated, sorted and comma-separated, so no tie-breaking is needed.

    Null or empty text has no words and no labels. Rows are deduplicated on `doc_id` and `text`, and
    a null `doc_id` is treated like any other ID. Other columns are ignored, and empty input
    produces empty output.
    """
    index = build_template_index(docs.sparkSession, templates)
    is_match = F.col("score").isNotNull()
    is_base_match = is_match & F.col("base")

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    notice = F.when(is_match, F.struct("start", "label", "score"))
    return (
        _score_positions(_match_postings(docs, index, slack), index)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.count_if(is_base_match).alias("n_base"),
            F.min(F.when(is_base_match, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base_match, F.col("start"))).alias("last_word"),
            collect_labels(is_base_match).alias("base_labels"),
            collect_labels(is_match).alias("labels"),
            F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
            F.sort_array(F.collect_list(notice)).alias("notices"),
        )
        .drop("text_hash")
    )
