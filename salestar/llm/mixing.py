"""Sample documents so that sources, languages and topics reach target shares of the tokens.

Tokens are counted per cell of (source, language, topic).  Iterative
proportional fitting rakes the cells' token weights to each margin in turn until
all hold.  A document is then drawn with a probability proportional to its
cell's weight over the cell's natural share.  A token budget sets how much is
drawn in all; no cell is raised beyond what it holds, so a scarce one is kept
whole and does not thin the others.  Every combination of values that occurs has
a cell of its own.  Up to CELLS_IN_MEMORY cells are fitted in memory, more of
them by aggregations over their stored table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.plans.storage import new_table_path, write_table

CELLS_IN_MEMORY = 100_000
STEPS, TOLERANCE = 200, 1e-4
BUDGET = 0.6
MARGINS = ("source", "lang", "topic")
TEMPER = {"source": 0.9, "lang": 0.9, "topic": 0.9}
TOPICS = {
    "legal": "license|licensed|copyright|rights|reserved|terms|warranty",
    "technical": "password|token|key|server|version|code|data",
    "contact": "mail|phone|call|contact|address",
}


def topic_of(text: Column) -> Column:
    """The topic whose words occur most often in the text, or general when none does."""
    every = "|".join(TOPICS.values())
    words = F.regexp_extract_all(text, F.lit(rf"(?<![A-Za-z])(?i:{every})(?![A-Za-z])"), F.lit(0))
    counts = lambda words: F.array(
        *[
            F.struct(F.size(F.filter(words, lambda w: F.lower(w).isin(*listed.split("|")))).alias("n"), F.lit(name).alias("name"))
            for name, listed in TOPICS.items()
        ]
    )
    top = F.transform(F.array(words), lambda w: F.array_max(counts(w)))[0]
    return F.transform(F.array(top), lambda t: F.when(t["n"] > 0, t["name"]).otherwise("general"))[0]


def full_level(split: Callable[[float], tuple[float, float]]) -> float:
    """The factor at which a margin's goals, none above its room, sum to 1 or all rooms are full.

    split gives, for a factor, the room of the values that are full and the goals of the others.
    """
    level = 0.0
    while True:
        filled, free = split(level)
        higher = (1 - filled) / free if free > 0 else level
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def reachable(goals: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Goals scaled to sum to 1, none above its room; what does not fit goes to the others in proportion."""

    def split(level: float) -> tuple[float, float]:
        full = goals * level >= room
        return room[full & (goals > 0)].sum(), goals[~full].sum()

    return np.minimum(goals * full_level(split), room)


def rake(cells: dict[tuple, float], targets: list[dict], steps: int = 200, tolerance: float = 1e-9, most: float = 1e9) -> dict[tuple, float]:
    """Weights of the cells whose sums over each margin equal its target shares.

    No cell weighs more than `most` times its natural share; what a value cannot
    take up for this reason, or for want of cells, the margin's others share.
    The steps end when the sums settle, also where not all targets can hold.
    """
    natural = np.array(list(cells.values()), float)
    natural /= natural.sum() or 1.0
    margins = []
    for k, target in enumerate(targets):
        values, at = np.unique(np.array([c[k] for c in cells], object), return_inverse=True)
        goals = np.array([target.get(v, 0.0) for v in values], float)
        margins.append((at, reachable(goals, most * np.bincount(at, natural, len(values)))))
    lift = np.ones(len(natural))
    last = [np.zeros(len(goals)) for _, goals in margins]
    for _ in range(steps):
        moved = 0.0
        for k, (at, goals) in enumerate(margins):
            sums = np.bincount(at, natural * np.minimum(lift, most), len(goals))
            factors = np.divide(goals, sums, out=np.ones(len(sums)), where=sums > 0)
            lift *= factors[at]
            moved = max(moved, np.abs(np.divide(sums - last[k], sums, out=np.zeros(len(sums)), where=sums > 0)).max(initial=0.0))
            last[k] = sums
        if moved < tolerance:
            break
    return dict(zip(cells, (natural * np.minimum(lift, most)).tolist()))


def tempered(shares: dict[str, float], exponent: float) -> dict[str, float]:
    """Shares raised to an exponent below 1, which lifts small ones, and scaled to sum to 1."""
    lifted = {v: s**exponent for v, s in shares.items() if s > 0}
    return {v: s / sum(lifted.values()) for v, s in lifted.items()}


def _raked_here(cells: DataFrame, targets: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """The cells with their rates, raked in memory."""
    tokens = {tuple(r[m] for m in MARGINS): float(r["n"]) for r in cells.collect()}
    total = sum(tokens.values()) or 1.0
    goals = []
    for k, m in enumerate(MARGINS):
        shares: dict[str, float] = {}
        for c, n in tokens.items():
            shares[c[k]] = shares.get(c[k], 0.0) + n / total
        goals.append(targets.get(m) or tempered(shares, TEMPER[m]))
    raked = rake(tokens, goals, STEPS, TOLERANCE, 1 / budget)
    rows = [(*c, budget * raked[c] * total / n if n > 0 else 1.0) for c, n in tokens.items()]
    return F.broadcast(cells.sparkSession.createDataFrame(rows, ", ".join(f"{m} string" for m in MARGINS) + ", rate double"))


def _raked_in_tables(cells: DataFrame, targets: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """The same rates for any number of cells: each step aggregates the stored cells and stores one factor per value."""
    spark = cells.sparkSession
    stored = lambda table: write_table(table, new_table_path(spark, "mixture_factors"))
    total = float(cells.agg(F.sum("n")).first()[0] or 1)
    factors = {}
    for m in MARGINS:
        values = cells.groupBy(m).agg((F.sum("n") / total / budget).alias("room"))
        if targets.get(m):
            given = spark.createDataFrame([(v, float(t)) for v, t in targets[m].items()], f"{m} string, goal double")
            values = values.join(given, m, "left").fillna(0.0, ["goal"])
        else:
            values = values.withColumn("goal", F.pow(F.col("room") * budget, F.lit(TEMPER[m])))
        values = stored(values)

        def split(level: float, values=values) -> tuple[float, float]:
            full = F.col("goal") * level >= F.col("room")
            filled = F.sum(F.when(full & (F.col("goal") > 0), F.col("room")).otherwise(0.0))
            return tuple(x or 0.0 for x in values.agg(filled, F.sum(F.when(~full, F.col("goal")).otherwise(0.0))).first())

        goal = F.least(F.col("goal") * full_level(split), "room")
        factors[m] = stored(values.select(m, goal.alias("goal"), F.lit(1.0).alias("factor"), F.lit(0.0).alias("last")))

    def lifted() -> DataFrame:
        table = cells.withColumn("lift", F.lit(1.0))
        for m in MARGINS:
            table = table.join(factors[m].select(m, "factor"), m).withColumn("lift", F.col("lift") * F.col("factor")).drop("factor")
        return table

    for _ in range(STEPS):
        moved = 0.0
        for m in MARGINS:
            sums = lifted().groupBy(m).agg(F.sum(F.col("n") / total * F.least("lift", F.lit(1 / budget))).alias("sum"))
            change = F.when(F.col("sum") > 0, F.col("goal") / F.col("sum")).otherwise(1.0)
            settled = F.when(F.col("sum") > 0, F.abs(1 - F.col("last") / F.col("sum"))).otherwise(0.0)
            step = factors[m].join(sums, m)
            factors[m] = stored(step.select(m, "goal", (F.col("factor") * change).alias("factor"), F.col("sum").alias("last"), settled.alias("moved")))
            moved = max(moved, factors[m].agg(F.max("moved")).first()[0] or 0.0)
        if moved < TOLERANCE:
            break
    rate = F.when(F.col("n") > 0, F.least(F.col("lift") * budget, F.lit(1.0))).otherwise(1.0)
    return stored(lifted().select(*MARGINS, rate.alias("rate")))


def mix_documents(
    documents: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 17,
    budget: float = BUDGET,
) -> DataFrame:
    """The sampled documents, with topic, n_tokens and inclusion probability.

    budget is the share of all tokens to keep, above 0 and at most 1; the larger
    it is, the less the mixture can depart from the natural shares.
    targets gives token shares per value of source, lang and topic; a margin
    without targets is tempered from its natural shares.  NULL sources and
    languages count as unknown.  Tokens are words between white space; documents
    without any are kept, as they weigh nothing.  No document is repeated.  The draw is a
    hash of the document's id: reruns draw alike, and repeated rows together.
    Columns named topic, n_tokens or probability are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    cell = {"source": F.coalesce("source", F.lit("unknown")), "lang": F.coalesce("lang", F.lit("unknown")), "topic": topic_of(body)}
    counted = documents.withColumns({f"_{m}": c for m, c in cell.items()} | {"_tokens": F.regexp_count(body, F.lit(r"\S++")).cast("long")})
    cells = counted.groupBy(*[F.col(f"_{m}").alias(m) for m in MARGINS]).agg(F.sum("_tokens").alias("n"))
    cells = write_table(cells, new_table_path(documents.sparkSession, "tokens_by_cell"))
    raked = _raked_here if cells.count() <= CELLS_IN_MEMORY else _raked_in_tables
    rates = raked(cells, targets or {}, budget).select(*[F.col(m).alias(f"_{m}") for m in MARGINS], F.col("rate").alias("_rate"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << 40)) / float(1 << 40)
    kept = [c for c in documents.columns if c not in ("topic", "n_tokens", "probability")]
    return (
        counted.join(rates, [f"_{m}" for m in MARGINS])
        .filter((draw < F.col("_rate")) | (F.col("_tokens") == 0))
        .select(*kept, F.col("_topic").alias("topic"), F.col("_tokens").alias("n_tokens"), F.col("_rate").alias("probability"))
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """doc_id, source, lang, topic, n_tokens and probability of the documents drawn for the mixture."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    return mix_documents(documents).drop("text")
