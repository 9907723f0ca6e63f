"""Mix data sources according to target weights, with exact word budgets.

Each document gets a hash-based sampling key. The documents of each source are range-sorted by that key across tasks,
and prefix sums of their sizes locate the cutoff for the source's budget. A budget larger than the source is filled
with full epochs first. Only ids, keys and sizes are sorted: texts are selected by comparing their keys to the cutoff.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import named
from tallyhouse.llm.corpus import cast_id_to_long, read_table, create_lookup_table
from tallyhouse.operators.frames import collect_scalar
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.storage.scratch import materialize

# In Java regexes, whitespace means the space character and the characters from tab to carriage return.
_WORD = r"\S+"
_WORD_END = r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` maps each source (None is allowed) to its weight; unlisted sources get weight 0. If it is a sequence,
    the weights are assigned round-robin to the sources in code point order, nulls last. The total budget is `volume`
    times the corpus size. Each source is capped at `max_epochs` times its own size, and any excess budget is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and neither they nor its volume or epochs may be negative"
            )


DEFAULT_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def plan_mix(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return `(doc_id, size, source_size, target, taken, source)` per row, with `taken` summed over all epochs.

    `size` is an expression for the document size, such as a stored token count, and defaults to the word count.
    Within a source, `taken` sums to `target` rounded down, and at most one document is partially sampled.

    A null or blank text, or a null or negative `size`, counts as size 0 and is never sampled. Null is treated as a
    separate source. Rows with null or duplicate ids are handled like any other. Empty input returns no rows.
    The result is deterministic.
    """
    plan = _build_plan(
        _compute_document_sizes(
            documents, config, _word_count() if size is None else size
        ),
        config,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the documents that `plan_mix` samples by word count, with all columns and one row per time sampled.

    A partially sampled document has its `text` truncated after the last sampled word; other columns are unchanged.
    """
    sizes = _compute_document_sizes(documents, config, _word_count())
    cutoffs = materialize(
        _build_plan(sizes, config)
        .filter("before <= remainder AND remainder < before + size")
        .selectExpr(
            "source_key",
            "epochs",
            "draw AS cut_draw",
            "tie AS cut_tie",
            "remainder - before AS cut_words",
        )
    )
    rows = documents.filter(F.col("text").rlike(_WORD)).select(
        _source_key(), _sampling_hash(config), F.struct("*").alias("row")
    )
    rows = join_lookup(rows, cutoffs, "source_key", "inner")
    full_docs = rows.select(
        "row", _repeat_rows(F.expr("epochs + IF(draw < cut_draw, 1, 0)"))
    ).select("row")

    # Duplicate rows share a sampling hash, so one row at the cutoff represents all copies sampled in the last epoch.
    cutoff_docs = materialize(
        rows.filter("draw = cut_draw")
        .select("source_key", "row")
        .dropDuplicates(["source_key"])
    )
    is_sampled = (
        "draw = cut_draw AND (tie < cut_tie OR (tie = cut_tie AND cut_words > 0))"
    )
    at_cutoff = join_lookup(
        join_lookup(sizes, cutoffs, "source_key", "inner", is_sampled),
        cutoff_docs,
        "source_key",
        "inner",
    )
    num_words = F.col("cut_words").cast("int")
    truncated = F.array_join(
        F.slice(F.split("row.text", F.lit(_WORD_END), num_words + 1), 1, num_words), ""
    )
    last_epoch = F.when(F.expr("tie < cut_tie"), F.col("row")).otherwise(
        F.col("row").withField("text", truncated)
    )
    return full_docs.union(at_cutoff.select(last_epoch)).select("row.*")


def _compute_document_sizes(
    documents: DataFrame, config: MixConfig, size: Column
) -> DataFrame:
    """Compute each row's keys and size. `tie` orders duplicate rows so a range sort can spread them across tasks."""
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    tiebreaker = F.monotonically_increasing_id().alias("tie")
    return materialize(
        documents.select(
            _source_key(),
            _sampling_hash(config),
            cast_id_to_long("doc_id"),
            size,
            tiebreaker,
        )
    )


def _build_plan(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Build the plan with its intermediate columns. `before` is the total size of the source's preceding rows."""
    sources = materialize(
        sizes.groupBy("source_key").agg(*named(source_size="sum(size)"))
    )
    cumulative = with_running_totals(
        sizes, ["source_key"], ["draw", "doc_id", "size", "tie"], size="size"
    )
    return (
        join_lookup(
            cumulative,
            _allocate_budgets(_assign_source_weights(sources, config), config),
            "source_key",
        )
        .selectExpr("*", "running_size - size AS before")
        .selectExpr(
            "*",
            "epochs * size + greatest(0, least(size, remainder - before)) AS taken",
            "IF(source_key = '~', NULL, substr(source_key, 2)) AS source",
        )
    )


def _assign_source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weights_df = create_lookup_table(
            sources.sparkSession, config.weights.items(), "source string, weight double"
        )
        return sources.join(
            weights_df.select(_source_key(), "weight"), "source_key", "left"
        ).fillna({"weight": 0.0})
    weight_index = F.pmod(F.col("running_count") - 1, F.lit(len(config.weights))).cast(
        "int"
    )
    weight = F.lit([float(weight) for weight in config.weights])[weight_index].alias(
        "weight"
    )
    return materialize(
        with_running_totals(sources, [], ["source_key"], count="1").select(
            *sources.columns, weight
        )
    )


def _allocate_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target` by water-filling, and split it into full `epochs` and a `remainder`.

    A source gets the smaller of its cap and its weight times a common level. Sources saturate in order of cap / weight,
    so the level is the maximum, over all prefixes of that order, of the level left after capping the prefix.
    """
    total = config.volume * (collect_scalar(sources, "sum(source_size)") or 0)
    capped = sources.withColumn("cap", F.col("source_size") * float(config.max_epochs))
    by_saturation = capped.filter("weight > 0").withColumn(
        "saturation", F.expr("cap / weight")
    )
    cumulative = with_running_totals(
        by_saturation, [], ["saturation", "source_key"], cap="cap", weight="weight"
    )
    level_expr = f"try_divide({float(total)!r}D - (running_cap - cap), total_weight - running_weight + weight)"
    level = collect_scalar(cumulative, f"max({level_expr})") or 0.0
    return materialize(
        capped.withColumn("target", F.least("cap", F.col("weight") * level))
        .withColumn("budget", F.floor(F.round("target", 6)))
        .selectExpr(
            "source_key",
            "source_size",
            "target",
            "budget div greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS remainder",
        )
    )


def _word_count() -> Column:
    return F.regexp_count(F.col("text").cast("string"), F.lit(_WORD))


def _source_key() -> Column:
    """Encode the source as a non-null join key that sorts the null source last."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~")
    ).alias("source_key")


def _sampling_hash(config: MixConfig) -> Column:
    return F.xxhash64(F.lit(config.seed), cast_id_to_long("doc_id"), "text").alias(
        "draw"
    )


def _repeat_rows(count: Column) -> Column:
    """Repeat each row `count` times."""
    return F.explode(F.when(count > 0, F.sequence(F.lit(1), count)))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sampled word count per document for weights 3, 1, 2, a 150% volume and at most two epochs."""
    return plan_mix(read_table(spark, source_dir, "documents"), DEFAULT_MIX)
