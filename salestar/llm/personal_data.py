"""Find personal data in text: fixed patterns, plus candidates judged by weak supervision.

Email addresses, IP addresses, card numbers and international phone numbers are
reported wherever they occur.  Looser candidates (local phone numbers, national
ids, bank accounts, names after a title) are judged by labelers that vote or
abstain: a format check, gazetteers, words before the span, and other personal
data close by.  Expectation-maximisation over the counts of vote patterns
estimates how reliable each labeler is, without any labelled rows.  Its
probabilities train a logistic span classifier, which decides.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm import spans as S
from salestar.plans.storage import new_table_path, write_table

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

LOCAL_PHONE = r"(?<![0-9A-Za-z+.(-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9A-Za-z-])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
BANK_ACCOUNT = r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}\b"
PERSON = r"\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora)\.?\x20[A-Z][a-z]+(?:\x20[A-Z][a-z]+)?"

BASE_KINDS = ("email", "ip", "card", "phone")
CANDIDATE_KINDS = ("local_phone", "national_id", "bank_account", "person")

FIRST_NAMES = (
    "Anna Anne Antonio Carlos Charles David Elena Emma Frank Hans Isabel Jack James Jean John Jose Juan Julia "
    "Karl Laura Louis Lucas Luis Maria Marie Martin Mary Michael Paul Peter Pierre Robert Sarah Sofia Thomas William"
).split()
PERSONAL_WORDS = r"(?i)\b(?:tel|telefon|telephone|phone|mobile|call|fax|contact|name|ssn|iban|account|passport|born|dear|email)\b"
OTHER_WORDS = r"(?i)\b(?:isbn|issn|version|order|invoice|figure|table|page|chapter|score|model|part|serial)\b"

LABELERS = ("format", "gazetteer", "context", "company")
ABSTAIN = -1


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _votes(span: Column, base_count: Column) -> Column:
    """One vote per labeler: 1 personal, 0 not personal, -1 no opinion."""
    value, before, kind = span["value"], span["before"], span["kind"]
    digits = _digits(value)
    strict = (
        F.when(kind == "local_phone", F.length(digits).between(9, 11))
        .when(kind == "national_id", ~value.rlike(r"^(?:000|666|9..)|-00-|-0000$"))
        .when(kind == "person", value.rlike(r"\x20[A-Z][a-z]+\x20[A-Z]"))
        .when(kind == "bank_account", F.length(F.replace(value, F.lit(" "), F.lit(""))).between(15, 34))
        .otherwise(F.lit(True))
    )
    listed = value.rlike(r"\b(?:" + "|".join(FIRST_NAMES) + r")\b") | value.rlike(r"^(?:DE|FR|ES|GB|IT|NL|BE|AT|CH)[0-9]{2}")
    return F.array(
        strict.cast("int"),
        F.when(listed, 1).when(kind.isin("person", "bank_account"), 0).otherwise(ABSTAIN),
        F.when(before.rlike(PERSONAL_WORDS), 1).when(before.rlike(OTHER_WORDS), 0).otherwise(ABSTAIN),
        F.when(kind.isin(*BASE_KINDS), F.when(base_count > 1, 1).otherwise(ABSTAIN)).when(base_count > 0, 1).otherwise(0),
    )


def span_candidates(documents: DataFrame, text: str = "text") -> DataFrame:
    """documents without the text, with `base` spans and `candidates` carrying votes and features."""
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = dict(zip(BASE_KINDS + CANDIDATE_KINDS, (EMAIL, IP, CARD, PHONE, LOCAL_PHONE, NATIONAL_ID, BANK_ACCOUNT, PERSON)))
    found = documents.select(
        *[documents[c] for c in documents.columns if c != text],
        *[S.find(body, pattern, kind).alias(f"_{kind}") for kind, pattern in patterns.items()],
    )
    valid = F.concat(
        "_email",
        F.filter("_ip", lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        F.filter("_card", lambda s: F.length(_digits(s["value"])).between(13, 19) & F.call_function("luhn_check", _digits(s["value"]))),
        F.filter("_phone", lambda s: F.length(_digits(s["value"])).between(9, 15)),
    )
    found = found.select(
        *[c for c in documents.columns if c != text],
        S.ordered(valid, BASE_KINDS, by_kind=True).alias("_base"),
        F.concat(*[f"_{k}" for k in CANDIDATE_KINDS]).alias("_loose"),
    )
    overlaps = lambda s: F.exists("_base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

    def judged(s: Column) -> Column:
        return F.struct(
            s["kind"].alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            _votes(s, F.size("_base")).alias("votes"),
            F.least(F.length(_digits(s["value"])), F.lit(20)).alias("digits"),
        )

    return found.select(
        *[c for c in documents.columns if c != text],
        F.transform("_base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("base"),
        F.transform(F.concat("_base", F.filter("_loose", lambda s: ~overlaps(s))), judged).alias("candidates"),
    )


def label_reliability(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50) -> dict[tuple[int, ...], float]:
    """Probability of being personal data per vote pattern, by expectation-maximisation.

    patterns pairs each pattern of votes with its number of spans; there are at
    most 3 ** labelers of them, whatever the corpus.  Labelers are taken as
    independent given the truth; counts are smoothed, so a labeler that always
    votes alike stays usable.  Votes start as a majority decision.
    """
    yes = {v: (1 + 2 * v.count(1)) / (2 + 2 * (v.count(1) + v.count(0))) for v, _ in patterns}
    for _ in range(steps):
        total = sum(n for _, n in patterns)
        prior = (1 + sum(n * yes[v] for v, n in patterns)) / (2 + total)
        says = []
        for k in range(len(LABELERS)):
            voted = [(v[k], n, yes[v]) for v, n in patterns if v[k] != ABSTAIN]
            true_yes = (2 + sum(n * p for vote, n, p in voted if vote == 1)) / (3 + sum(n * p for _, n, p in voted))
            false_yes = (1 + sum(n * (1 - p) for vote, n, p in voted if vote == 1)) / (3 + sum(n * (1 - p) for _, n, p in voted))
            says.append((true_yes, false_yes))
        for v, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for vote, (true_yes, false_yes) in zip(v, says):
                if vote != ABSTAIN:
                    odds += math.log(true_yes / false_yes) if vote else math.log((1 - true_yes) / (1 - false_yes))
            yes[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return yes


def _features(span: Column) -> list[Column]:
    votes = span["votes"]
    return [
        *[(votes[k] == 1).cast("double") for k in range(len(LABELERS))],
        *[(votes[k] == 0).cast("double") for k in range(len(LABELERS))],
        *[(span["kind"] == kind).cast("double") for kind in CANDIDATE_KINDS],
        (span["digits"] / 20).cast("double"),
    ]


def fit_span_classifier(parts: DataFrame):
    """A function from a candidate span column to its probability of being personal data.

    Trained on distinct feature rows weighted by how many spans share them.
    Without candidates every probability is 0.
    """
    spans = parts.select(F.explode("candidates").alias("span"))
    shapes = spans.groupBy("span.votes", "span.kind", "span.digits").count().collect()
    if not shapes:
        return lambda span: F.lit(0.0)
    counts: dict[tuple[int, ...], int] = {}
    for s in shapes:
        counts[tuple(s["votes"])] = counts.get(tuple(s["votes"]), 0) + s["count"]
    personal = label_reliability(list(counts.items()))
    rows = [
        (s["votes"], s["kind"], s["digits"], label, s["count"] * (p if label else 1 - p))
        for s in shapes
        for p in [personal[tuple(s["votes"])]]
        for label in (0.0, 1.0)
    ]
    spark = parts.sparkSession
    training = spark.createDataFrame(rows, "votes array<int>, kind string, digits int, label double, weight double")
    training = training.coalesce(1).select("label", "weight", array_to_vector(F.array(*_features(F.struct("votes", "kind", "digits")))).alias("features"))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50, standardization=False).fit(training)
    weights, intercept = [float(w) for w in model.coefficients], float(model.intercept)

    def probability(span: Column) -> Column:
        score = F.lit(intercept)
        for w, feature in zip(weights, _features(span)):
            score = score + F.lit(w) * feature
        return 1 / (1 + F.exp(-score))

    return probability


def find_personal_data(documents: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """documents without the text, with `base` and `judged` arrays of (kind, start, end).

    judged holds the loose candidates that the classifier gives threshold or
    more.  Columns named base or judged are replaced.  NULL and empty texts have
    empty arrays; repeated rows are searched each on its own.
    """
    parts = span_candidates(documents.drop("base", "candidates", "judged"), text)
    parts = write_table(parts, new_table_path(documents.sparkSession, "personal_candidates"))
    probability = fit_span_classifier(parts)
    accepted = F.filter("candidates", lambda s: s["kind"].isin(*CANDIDATE_KINDS) & (probability(s) >= threshold))
    return parts.withColumn(
        "judged", F.transform(accepted, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    ).drop("candidates")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans found."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents)
    return found.select(
        "doc_id",
        *[S.count_of(F.col("base"), k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(S.written(F.col("base")), 256).alias("base_sha256"),
        S.written(S.ordered(F.concat("base", "judged"), BASE_KINDS + CANDIDATE_KINDS, by_kind=True)).alias("spans"),
    )
