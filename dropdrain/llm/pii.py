"""Finding personal data and credentials in text.

Generators with high recall propose spans. Emails, IP addresses, card numbers and phone
numbers have a format that can be checked (octets, check digit, number of digits) and are
taken when it holds. Where it does not, the match may be several numbers in a row: runs of its
groups of digits are proposed too, and boosted trees judge them by how much they look like
the numbers that stand alone. Access keys, passwords and tokens have none: boosted trees judge these
candidates by their make-up and the characters around them, at a threshold calibrated for
precision. The trees learn from candidates whose assignment names them (``password=...``);
that name is no feature, so they also find credentials that stand alone. Candidates that are
named are credentials whatever the trees say.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropdrain.session import materialize

KINDS = ("email", "ip", "card", "phone", "secret")
CHECKED = KINDS[:4]

# Each pattern starts where a run of its characters starts (or the last match ended) and never gives
# characters back, so the time to search a text grows with its length only.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+",
}
#: Longer runs of numbers joined by dots, in which an IP address may start at any.
_DOTTED = r"(?<![0-9])[0-9]++(?:\.[0-9]++){4,}+"
#: Usual ways to write a card or phone number, for when there is too little to learn from.
_USUAL = {
    "card": r"^(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{3})?|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5})$",
    "phone": r"^\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,8}){1,4}$",
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_NAMED = r"(?i)(?:passw(?:or)?d|pwd|secret|token|credential|(?:api|access|private)[ _-]?key)[\"']?\s*[:=]\s*[\"']?$"
CONTEXT = 32

#: Most candidates the trees learn from: those that are named as credentials, and the others.
NAMED_SAMPLE = 10_000
OTHER_SAMPLE = 20_000
MIN_PRECISION = 0.95
MIN_EXAMPLES = 20
#: Most groups of digits in a number.
MOST_GROUPS = 19
#: Share of the numbers standing alone that a number inside a longer match has to resemble.
LIKENESS = 0.95


def _proposed(text: Column, pattern: str) -> Column:
    """Each match with the length of the text since the last one and the end of that text."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(
        F.length(gap).cast("long").alias("gap"), F.right(gap, F.lit(CONTEXT)).alias("context"), match.alias("match")))


def _format_holds() -> Column:
    digits = F.regexp_replace("match", "[^0-9]", "")
    octets = rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"
    return (
        F.when(F.col("kind") == "ip", F.col("match").rlike(octets))
        .when(F.col("kind") == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def proposals(docs: DataFrame) -> DataFrame:
    """(row, doc_id, proposed) for every row of ``docs`` (doc_id, text): the matches of each kind, and those
    of kind 'dotted', runs of more numbers than an IP address has."""
    text = F.col("text")
    may_hold = {"email": text.contains("@"), "phone": text.contains("+")}
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.when(may_hold.get(kind, text.rlike("[0-9]")), _proposed(text, pattern)).alias("found"))
                      for kind, pattern in (PATTERNS | {"dotted": _DOTTED}).items()))
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.filter(kinds, lambda k: F.size(k["found"]) > 0).alias("proposed"))


def candidates(proposed: DataFrame) -> DataFrame:
    """(row, kind, start, end, match, context) for every match of ``proposals``, in code points, end
    exclusive. A kind's spans are leftmost and don't overlap; those of different kinds may."""
    found = proposed.select("row", F.inline("proposed")).select("row", "kind", F.posexplode("found").alias("n", "span"))
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("span.gap") + F.length("span.match")).over(so_far)
    return found.select("row", "kind", "span.match", "span.context", end.alias("end")).withColumn("start", F.col("end") - F.length("match"))


def _numbers_inside(failed: DataFrame) -> DataFrame:
    """(row, kind, match, context, start, end) for every run of whole groups of digits in ``failed``
    (as from ``candidates``) whose format holds. They may overlap; ``context`` is the text before
    the whole match. A phone number starts where its match does."""
    groups, between = F.regexp_extract_all("match", F.lit("[0-9]+"), F.lit(0)), F.split("match", "[0-9]+", -1)
    # Longer groups and separators are cut: no number has them, and each piece is copied to the runs it is in.
    pieces = failed.select("row", "kind", "context", F.col("start").alias("from"), F.posexplode(F.zip_with(
        F.slice(between, F.lit(1), F.size(groups)), groups, lambda gap, group: F.struct(
            F.left(gap, F.lit(5)).alias("gap"), F.left(group, F.lit(20)).alias("group"),
            F.length(group).alias("digits"), (F.length(gap) + F.length(group)).cast("long").alias("length")))).alias("n", "piece"))
    along = Window.partitionBy("row", "kind", "from").orderBy("n")
    end = F.col("from") + F.sum("piece.length").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pieces = pieces.withColumn("end", end).withColumn("start", F.col("end") - F.col("piece.digits"))
    ahead = F.collect_list(F.struct("piece.gap", "piece.group", "end")).over(along.rowsBetween(Window.currentRow, MOST_GROUPS - 1))
    pieces = pieces.select("row", "kind", "context", "start", "n", ahead.alias("ahead")).filter("kind <> 'phone' or n = 0")
    sizes = F.when(F.col("kind") == "dotted", F.when(F.size("ahead") >= 4, F.array(F.lit(4)))).otherwise(F.sequence(F.lit(1), F.size("ahead")))
    runs = pieces.withColumn("size", F.explode(sizes)).withColumn("ahead", F.slice("ahead", F.lit(1), F.col("size")))
    written = F.array_join(F.transform("ahead", lambda p, n: F.when(n == 0, p["group"]).otherwise(F.concat(p["gap"], p["group"]))), "")
    plus = F.when(F.col("kind") == "phone", 1).otherwise(0)
    return runs.select(
        "row", F.when(F.col("kind") == "dotted", "ip").otherwise(F.col("kind")).alias("kind"), F.concat(F.repeat(F.lit("+"), plus), written).alias("match"),
        "context", (F.col("start") - plus).alias("start"), F.element_at("ahead", -1)["end"].alias("end"),
    ).filter(_format_holds() & (F.length("match") == F.col("end") - F.col("start")))


def _share(of: str) -> Column:
    return F.length(F.regexp_replace("match", f"[^{of}]", "")) / F.length("match")


FEATURES = {
    "length": lambda: F.least(F.length("match"), F.lit(200)).cast("double"),
    "digits": lambda: _share("0-9"),
    "upper": lambda: _share("A-Z"),
    "lower": lambda: _share("a-z"),
    "hexadecimal": lambda: _share("0-9a-f"),
    "different": lambda: F.size(F.array_distinct(F.split("match", ""))) / F.length("match"),
    "changes": lambda: F.length(F.regexp_replace("match", "[0-9]+|[a-z]+|[A-Z]+", "x")) / F.length("match"),
    "quoted": lambda: F.col("context").rlike("[\"'`]$").cast("double"),
    "assigned": lambda: F.col("context").rlike("[:=][ \"']*$").cast("double"),
    "after_space": lambda: F.col("context").rlike(r"(^|\s)$").cast("double"),
}


NUMBER_FEATURES = {
    "card": lambda: (F.col("kind") == "card").cast("double"),
    "phone": lambda: (F.col("kind") == "phone").cast("double"),
    "digits": lambda: F.length(F.regexp_replace("match", "[^0-9]", "")).cast("double"),
    "groups": lambda: F.regexp_count("match", F.lit("[0-9]+")).cast("double"),
    "first_group": lambda: F.length(F.regexp_extract("match", "[0-9]+", 0)).cast("double"),
    "last_group": lambda: F.length(F.regexp_extract("match", "[0-9]+$", 0)).cast("double"),
    "separators": lambda: F.size(F.array_distinct(F.split(F.regexp_replace("match", "[0-9]", ""), ""))).cast("double"),
    "assigned": FEATURES["assigned"],
    "after_space": FEATURES["after_space"],
}


def _described(spans: DataFrame, features: dict = FEATURES) -> DataFrame:
    made = spans.withColumns({name: make() for name, make in features.items()})
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(made)


def _counted(spans: DataFrame, features: dict, *keys: str) -> DataFrame:
    """How many (``n``) of ``spans`` have the same ``keys`` and features: trees learn the same from these rows,
    weighted by ``n``, as from every single span. Sorted, so that each run learns alike."""
    made = spans.withColumns({name: make() for name, make in features.items()}).groupBy(*keys, *features).agg(F.count("*").alias("n"))
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(made.sortWithinPartitions(*keys, *features))


def _like_those_alone(inside: DataFrame, alone: DataFrame) -> DataFrame:
    """The numbers of ``inside`` that look as likely to stand alone as ``LIKENESS`` of those in ``alone``
    do, by boosted trees that tell the two apart; with too few of either, those written in a usual way."""
    usual = reduce(lambda rest, kind: F.when(F.col("kind") == kind, F.col("match").rlike(_USUAL[kind])).otherwise(rest), _USUAL, F.lit(True))
    different = [spans.select("kind", "match", "context").distinct().withColumn("label", F.lit(label)) for label, spans in ((1.0, alone), (0.0, inside))]
    examples = materialize(_counted(different[0].unionByName(different[1]), NUMBER_FEATURES, "label", "kind"))
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").agg(F.sum("n").alias("count")).collect()}
    if min(counts.get(0.0, 0), counts.get(1.0, 0)) < MIN_EXAMPLES:
        return inside.filter(usual)
    share = F.when(F.col("label") == 1, 1 / counts[1.0]).otherwise(1 / counts[0.0])
    weighted = examples.withColumn("weight", F.col("n") * share * sum(counts.values()) / 2)
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="weight").fit(weighted)
    least = {r["kind"]: r["least"] for r in model.transform(examples.filter("label = 1")).groupBy("kind").agg(
        F.percentile(_belief(), F.lit(1 - LIKENESS), F.col("n")).alias("least")).collect()}
    enough = reduce(lambda rest, kind: F.when(F.col("kind") == kind, _belief() >= least[kind] - 1e-9).otherwise(rest), least, usual)
    return model.transform(_described(inside, NUMBER_FEATURES)).filter(enough)


def _named() -> Column:
    """Whether an assignment names the candidate as a credential, or it has the format of an AWS key id."""
    return F.col("context").rlike(_NAMED) | F.col("match").rlike("^(AKIA|ASIA)[A-Z0-9]{16}$")


def train(spans: DataFrame) -> tuple[Model, float] | None:
    """Boosted trees for credentials and their threshold, or None with too few examples.

    Fitted on up to ``NAMED_SAMPLE`` different candidates that are named and ``OTHER_SAMPLE`` that are
    not, those with the smallest hashes, so that rare credentials are learned in a table of any
    size. A third of the sample calibrates the threshold, the lowest with ``MIN_PRECISION``
    when each example counts for all candidates of its class that it stands for.
    """
    different = materialize(
        spans.select("match", "context", _named().cast("double").alias("label"), F.xxhash64("match", "context").alias("place")).distinct())
    totals = {r["label"]: r["count"] for r in different.groupBy("label").count().collect()}
    chosen = [
        different.filter(F.col("label") == label).orderBy("place", "match", "context").limit(most)
        .withColumn("weight", F.lit(max(totals.get(label, 0) / most, 1.0)))
        for label, most in ((1.0, NAMED_SAMPLE), (0.0, OTHER_SAMPLE))
    ]
    sample = materialize(_described(chosen[0].unionByName(chosen[1])))
    held_out = F.pmod("place", F.lit(3)) == 0
    counts = {(r["held"], r["label"]): r["count"] for r in sample.groupBy(held_out.alias("held"), "label").count().collect()}
    if min(counts.get((False, 0.0), 0), counts.get((False, 1.0), 0)) < MIN_EXAMPLES:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1).fit(sample.filter(~held_out))
    steps = model.transform(sample.filter(held_out)).groupBy(F.floor(_belief() * 50).alias("step")).agg(
        F.sum("weight").alias("all"), F.sum(F.col("label") * F.col("weight")).alias("right")).orderBy(F.desc("step")).collect()
    threshold, taken, right = 1.01, 0.0, 0.0
    for step in steps:
        taken, right = taken + step["all"], right + step["right"]
        if right >= MIN_PRECISION * taken:
            threshold = step["step"] / 50
    return model, threshold


def _belief() -> Column:
    return vector_to_array("probability")[1]


def _apart(spans: DataFrame, others: DataFrame) -> DataFrame:
    """``spans`` that overlap none of ``others``."""
    others = others.select(F.col("row").alias("other"), F.col("start").alias("other_start"), F.col("end").alias("other_end"))
    overlap = (F.col("start") < F.col("other_end")) & (F.col("other_start") < F.col("end"))
    return spans.join(others, (F.col("row") == F.col("other")) & overlap, "left_anti")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(row, doc_id, spans) for every row of ``docs`` (doc_id, text): spans is an array of (start, kind,
    end, whole), in code points, end exclusive, ordered by start and then kind as in ``KINDS``.

    ``whole`` marks the matches of a pattern whose format holds. The other spans are numbers found
    inside longer matches, which may overlap each other, and credentials; they overlap no whole
    one, and credentials no number. Null and empty texts have no spans. ``row`` numbers the
    rows; other columns are ignored.
    """
    rows = materialize(proposals(docs))
    # A match that fails with fewer digits than a number of its kind has can't hold one.
    may_hold = F.col("kind").isin("card", "phone", "dotted") & (F.length("match") >= 9)
    holds = (F.col("kind") != "dotted") & _format_holds()
    spans = materialize(candidates(rows).withColumn("holds", holds).filter(F.col("holds") | may_hold))
    whole = spans.filter("holds and kind <> 'secret'")
    inside = materialize(_apart(_numbers_inside(spans.filter("not holds")), whole))
    wanted = ["row", "kind", "start", "end"]
    checked = whole.select(*wanted, F.lit(True).alias("whole"))
    if not inside.isEmpty():
        checked = materialize(checked.unionByName(_like_those_alone(inside, whole.filter("kind <> 'email'")).select(*wanted, F.lit(False).alias("whole"))))
    credentials = spans.filter("kind = 'secret'")
    secrets = _apart(credentials, checked)
    fitted = train(credentials)
    if fitted:
        model, threshold = fitted
        secrets = model.transform(_described(secrets)).filter(_named() | (_belief() >= threshold))
    else:
        secrets = secrets.filter(_named())
    checked = checked.unionByName(secrets.select(*wanted, F.lit(False).alias("whole")))
    order = reduce(lambda rest, n: F.when(F.col("kind") == KINDS[n], n).otherwise(rest), range(len(KINDS)), F.lit(None))
    found = checked.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("rank"), "kind", "end", "whole"))).alias("spans"))
    return rows.select("row", "doc_id").join(found, "row", "left").select("row", "doc_id", F.coalesce(
        F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["end"], s["whole"])), F.array()).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` (as from ``find_personal_data``) replaced by its kind in
    brackets; spans that overlap become one, of the kind that starts first."""
    done = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def replace(state: Column, span: Column) -> Column:
        clean = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text"))
        return F.when(span["start"] < state["at"], longer).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["text"], clean, F.lit("["), span["kind"], F.lit("]")).alias("text")))

    return F.aggregate(spans, done, replace, lambda s: F.concat(s["text"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def span_digest(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of whole spans of each checked kind, the SHA-256 of those
    spans written as kind:start:end, and all spans written so, joined by commas."""
    found = find_personal_data(docs)
    base = F.filter("spans", lambda s: s["whole"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in CHECKED),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["whole"] & (s["kind"] == kind))).cast("long")
