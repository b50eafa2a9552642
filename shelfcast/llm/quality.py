"""A quality score for texts: rules from shallow trees, weighed by a lasso, as column expressions."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lineage import settle

#: Labelled texts that the model is fitted on at most; those with the smallest id hashes.
SAMPLE = 12_000
TREES, DEPTH, PENALTY = 20, 3, 0.002
STATISTICS = ("symbols", "bars", "shouts", "stops", "digits", "capitals", "repeats")


class Rule(NamedTuple):
    """A weight for texts that meet all conditions (statistic, below or not, value)."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float


class Rules(NamedTuple):
    intercept: float
    rules: list[Rule]


def statistics(text: Column) -> Column:
    """What the rules look at: a struct of shares of a text's characters or words; 0 for empty texts.

    One pass keeps the few characters that are counted, so that counting them reads little.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    counted = F.regexp_replace(text, r"[^\p{Lu}0-9#$%&*+<=>@\\^_`{}~|!?.,;:]+", "")
    words = F.length(F.regexp_replace(text, r"\s*+\S++\s*+|\s++", "w"))
    repeats = F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s(?=\1(?!\S))"))
    counts = F.struct(counted.alias("counted"), F.length(text).alias("size"), words.alias("words"), repeats.alias("repeats"))

    def shares(c: Column) -> Column:
        size, words = F.greatest(c["size"], F.lit(1)), F.greatest(c["words"], F.lit(1))
        number = lambda letters: F.length(c["counted"]) - F.length(F.translate(c["counted"], letters, ""))
        found = {
            "symbols": number("#$%&*+<=>@\\^_`{}~") / size,
            "bars": number("|") / words,
            "shouts": number("!?") / words,
            "stops": number(".,;:") / words,
            "digits": number("0123456789") / size,
            "capitals": F.length(F.regexp_replace(c["counted"], r"[^\p{Lu}]+", "")) / size,
            "repeats": c["repeats"] / words,
        }
        return F.struct(*[found[n].cast("double").alias(n) for n in STATISTICS])

    return F.transform(F.array(counts), shares)[0]


def _paths(tree: str) -> set[tuple[tuple[str, bool, float], ...]]:
    """The conditions that lead to each node of a tree, from its printed form."""
    found, path = set(), []
    for depth, _, feature, sign, value in re.findall(r"^( +)(If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", tree, re.MULTILINE):
        del path[sum(d < len(depth) for d, _ in path) :]
        path.append((len(depth), (feature, sign == "<=", float(value))))
        found.add(tuple(sorted({c for _, c in path})))
    return found


def _meets(conditions: tuple, values: dict[str, Column]) -> Column:
    tests = [values[name] <= value if below else values[name] > value for name, below, value in conditions]
    met = tests[0]
    for test in tests[1:]:
        met = met & test
    return met.cast("double")


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> Rules:
    """Learn rules from the texts of ``docs`` that ``labels`` calls 1 (good) or 0.

    At most ``sample`` labels are used.  A random forest of shallow trees proposes conjunctions of
    thresholds; an L1-penalised logistic regression over them keeps few.  Rows with a null id or
    label are left out.  With labels of one kind only every text gets that label, without any 1.
    """
    names = list(STATISTICS)
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    rows = settle(texts.select("label", F.inline(F.array(statistics(F.col("text"))))).repartition(4))
    good, count = rows.agg(F.sum("label"), F.count("*")).first()
    if not count or good in (0, count):
        return Rules(4.0 if good or not count else -4.0, [])
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="sqrt", maxBins=256, subsamplingRate=0.7).fit(vectors)
    paths = sorted(set().union(*[_paths(tree.toDebugString) for tree in forest.trees]))
    paths = [tuple((names[int(f)], below, value) for f, below, value in path) for path in paths]
    held = {n: F.col(n) for n in names}
    met = rows.select("label", F.array(*[_meets(p, held) for p in paths]).alias("met"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=40, standardization=False).fit(met.select("label", array_to_vector("met").alias("features")))
    return Rules(float(model.intercept), [Rule(p, float(w)) for p, w in zip(paths, model.coefficients, strict=True) if abs(w) > 1e-6])


def score_quality(texts: DataFrame, rules: Rules, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add a column with the chance, 0 to 1, that a text is good.

    The rules are compiled into column expressions over the text's statistics, which are computed
    once per row.  A null text counts as empty.  An existing column of that name is replaced.
    """
    names = {n: f"_statistic_{n}" for n in STATISTICS}
    # Generated columns are not copied into every use, nor into a filter on the score.
    staged = texts.select("*", F.inline(F.array(statistics(F.col(text_col)))).alias(*names.values()))
    total = F.lit(rules.intercept)
    for rule in rules.rules:
        total = total + F.lit(rule.weight) * _meets(rule.conditions, {n: F.col(c) for n, c in names.items()})
    return staged.withColumn(name, 1 / (1 + F.exp(-total))).drop(*names.values())
