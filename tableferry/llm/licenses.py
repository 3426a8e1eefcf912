"""Detect licence notices with MinHash LSH over sliding windows, using only built-in Spark functions.

Templates are grouped by length, and each group has a stride at least as long as its templates. For each stride, a
text is split into windows that are two strides long and overlap by one, so any occurrence of a template fits entirely
in some window. A window's MinHash bands retrieve candidate templates, which are verified by exact containment: the
fraction of the template's shingles found in the window.

Shingles that appear in no template of the same stride are dropped from a window. This does not affect containment,
raises the Jaccard similarity that banding depends on, and keeps ordinary prose out of the shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.errors import RequestError
from tableferry.llm.texts import row_key, whole_text
from tableferry.scratch import stage_observed

SHINGLE_WORDS = 3

# These limits bound the three broadcast tables: template shingles, band keys and shingle sets.
MAX_TEMPLATES = 20_000
MAX_TEMPLATE_SHINGLES = 2_000_000


@dataclass(frozen=True)
class Banding:
    """LSH settings: ``rows`` MinHashes per band, and enough bands for a false negative rate of at most ``max_miss``."""

    min_containment: float = 0.8
    max_miss: float = 0.001
    rows: int = 1

    def __post_init__(self) -> None:
        if not (
            0 < self.min_containment <= 1 and 0 < self.max_miss < 1 and self.rows >= 1
        ):
            raise RequestError(
                "containment and miss chance must lie between 0 and 1, and a band needs a row"
            )

    def least_similarity(self, window_ratio: float) -> float:
        """Return the minimum Jaccard similarity of a true match, given the window-to-template shingle count ratio."""
        return self.min_containment / (window_ratio + 1 - self.min_containment)

    def bands(self, window_ratio: float) -> int:
        """Return the minimum number of bands that satisfies ``max_miss`` at the worst-case similarity."""
        return math.ceil(
            math.log(self.max_miss)
            / math.log1p(-(self.least_similarity(window_ratio) ** self.rows))
        )


def find_licenses(
    docs: DataFrame, templates: DataFrame, banding: Banding | None = None
) -> DataFrame:
    """Return ``(doc_id, text_hash, license, containment, first_word)`` for each licence found in a document.

    ``templates`` has ``(license, family, text)`` rows; those with a null licence or fewer than three words are
    ignored. Words are case-insensitive runs of letters and digits, and ``first_word`` is a zero-based word offset.
    When matches from one family overlap, those with the highest containment are kept, unless their matched shingles
    are a subset of a longer match's. Null and empty texts have no matches, and duplicate rows are reported once.
    """
    banding = banding or Banding()
    prepared_templates, window_ratio = _prepare_templates(templates)
    shingles = F.col("shingles")
    stride = F.col("stride")
    position = F.col("place")
    band_keys = F.explode(
        _band_keys(shingles, banding.bands(window_ratio), banding.rows)
    ).alias("band")

    template_shingles = prepared_templates.select(
        stride, F.explode(shingles).alias("shingle")
    ).distinct()
    stride_index = F.floor(position / stride)
    windows = (
        docs.select(row_key().alias("key"), _tokenize(whole_text()).alias("words"))
        .select(
            "key",
            F.posexplode(_shingle_hashes(F.col("words"))).alias("place", "shingle"),
        )
        .join(F.broadcast(template_shingles), "shingle")
        .withColumn("window", F.explode(F.array(stride_index - 1, stride_index)))
        .groupBy("key", stride, "window")
        .agg(F.array_sort(F.collect_set(F.struct(position, "shingle"))).alias("placed"))
        .withColumn("shingles", F.array_distinct(F.col("placed")["shingle"]))
    )

    # Rows are already partitioned by window, so deduplicating the candidates needs no extra shuffle.
    candidates = (
        windows.select("key", stride, "window", "placed", band_keys)
        .join(
            F.broadcast(prepared_templates.select("template", stride, band_keys)),
            ["stride", "band"],
        )
        .select("key", stride, "window", "placed", "template")
        .distinct()
    )
    matched_shingles = F.filter(
        "placed", lambda entry: F.array_contains(shingles, entry["shingle"])
    )
    matches = (
        candidates.join(F.broadcast(prepared_templates.drop("stride")), "template")
        .select(
            "key",
            "license",
            "family",
            F.size(shingles).alias("size"),
            matched_shingles.alias("shared"),
        )
        .withColumn(
            "containment",
            F.size(F.array_distinct(F.col("shared")["shingle"])) / F.col("size"),
        )
        .filter(F.col("containment") >= banding.min_containment)
        .withColumns(
            {
                "first_word": F.array_min("shared.place"),
                "last_word": F.array_max("shared.place"),
            }
        )
        .withColumn("shared", F.col("shared")["shingle"])
    )
    best_match = F.max(
        F.struct("containment", (-F.col("first_word")).alias("earliness"))
    )
    return (
        _resolve_overlapping_matches(matches)
        .groupBy("key", "family", "license")
        .agg(best_match.alias("best"))
        .select(
            "key.*",
            "license",
            "best.containment",
            (-F.col("best.earliness")).alias("first_word"),
        )
    )


def list_licenses(
    docs: DataFrame, templates: DataFrame, banding: Banding | None = None
) -> DataFrame:
    """Return ``(doc_id, licenses, containment)`` per row: sorted licences and the highest containment, or 0 if none."""
    licenses_by_doc = (
        find_licenses(docs, templates, banding)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(
            F.array_sort(F.collect_set("license")).alias("licenses"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        docs.select(row_key().alias("key"))
        .join(licenses_by_doc, "key", "left")
        .select(
            "key.doc_id",
            F.coalesce("licenses", F.array()).alias("licenses"),
            F.coalesce("containment", F.lit(0.0)).alias("containment"),
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingle_hashes(words: Column) -> Column:
    """Hash every shingle of ``SHINGLE_WORDS`` consecutive words, in order."""
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
    )
    return F.transform(
        start_words,
        lambda word, pos: F.xxhash64(
            word, *(words[pos + i] for i in range(1, SHINGLE_WORDS))
        ),
    )


def _band_keys(shingles: Column, num_bands: int, rows: int) -> Column:
    def min_hash(seed: Column) -> Column:
        return F.array_min(
            F.transform(shingles, lambda shingle: F.xxhash64(seed, shingle))
        )

    band_ids = F.sequence(F.lit(0), F.lit(num_bands - 1))
    return F.transform(
        band_ids,
        lambda band: F.xxhash64(
            band, *(min_hash(band * rows + row) for row in range(rows))
        ),
    )


def _prepare_templates(templates: DataFrame) -> tuple[DataFrame, float]:
    """Return the valid templates with their shingle sets and strides, and the maximum window-to-template size ratio."""
    ordered_shingles = F.col("in_order")
    prepared_templates, metrics = stage_observed(
        templates.filter(F.col("license").isNotNull())
        .select(
            "license",
            F.coalesce("family", "license").alias("family"),
            _tokenize(whole_text()).alias("words"),
        )
        .withColumn("in_order", _shingle_hashes(F.col("words")))
        .filter(F.size(ordered_shingles) > 0)
        .select(
            F.monotonically_increasing_id().alias("template"),
            "license",
            "family",
            F.array_distinct(ordered_shingles).alias("shingles"),
            F.pow(2, F.ceil(F.log2(F.size(ordered_shingles))))
            .cast("int")
            .alias("stride"),
        ),
        templates=F.count("*"),
        shingles=F.sum(F.size("shingles")),
        window_ratio=F.max(2 * F.col("stride") / F.size("shingles")),
    )
    if (
        metrics["templates"] > MAX_TEMPLATES
        or (metrics["shingles"] or 0) > MAX_TEMPLATE_SHINGLES
    ):
        raise RequestError(
            f"scan for at most {MAX_TEMPLATES} templates of {MAX_TEMPLATE_SHINGLES} shingles at a time"
        )
    return prepared_templates, metrics["window_ratio"] or 2.0


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the best matches in each overlapping group, per document and licence family."""
    position_window = Window.partitionBy("key", "family").orderBy("first_word")
    max_previous_end = F.max("last_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_window = Window.partitionBy("key", "family", "stretch").orderBy(
        F.desc("containment"), F.desc("size")
    )
    return (
        matches.withColumn("after_gap", F.col("first_word") > max_previous_end)
        .withColumn("stretch", F.count_if("after_gap").over(position_window))
        .withColumns(
            {
                "rank": F.rank().over(rank_window),
                "best": F.first(F.struct("containment", "shared")).over(rank_window),
            }
        )
        .filter(F.col("containment") == F.col("best.containment"))
        .filter(
            (F.col("rank") == 1) | (F.size(F.array_except("shared", "best.shared")) > 0)
        )
    )
