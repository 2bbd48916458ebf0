"""Personal data in text: exact patterns, and a classifier learned from votes without labels.

Emails, IP addresses, card and phone numbers that match their patterns are always reported.
Other numbers and codes may be personal too.  Each candidate gets votes from labelers that
look at its form, at lists of known prefixes and at the words before it.  No labeler is
trusted as such: expectation-maximisation estimates how reliable each is from how they agree,
and a classifier over the candidates' features, trained on the votes' estimates, decides.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# Runs are matched possessively and only from their start, so long runs take linear time;
# \G lets a match begin right where the one before ended.
_FOUND = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Words that speak for and against personal data right before a candidate.
CUES = r"(?i)(?:token|secret|password|passwd|key|card|visa|iban|tel|phone|mobile|call|mail|ip|id)\W*$"
COUNTER_CUES = r"(?i)(?:version|isbn|issn|no|page|fig|figure|table|section|eq|doi|\$|€|£)\W*$"
#: First digits of the large card networks' numbers, and prefixes that public services give keys.
KNOWN_PREFIXES = {"card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
                  "secret": r"^(?:AKIA|ASIA|ghp_|gho_|sk-|sk_live_|xox[abp]-|AIza)"}

_CONTEXT = 24
VOTERS = ("form", "gazetteer", "context")
_STEPS = 12


def _matches(text: Column, kind: str, worth_trying: Column) -> Column:
    """Every match of a kind, as structs with its place, its text and what stands before it."""
    pattern = F.lit(_FOUND[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, _FOUND[kind], -1), F.lit(1), F.size(found))
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,kind:string,value:string,before:string>>)")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(_CONTEXT)).alias("before")))).alias("spans"))

    pairs = F.zip_with(gaps, found, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(worth_trying, F.aggregate(pairs, start, place, lambda s: s["spans"])).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_exact(span: Column) -> Column:
    """Whether a match is of its kind beyond doubt."""
    digits = _digits(span["value"])
    card = F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return (F.when(span["kind"] == "email", True)
            .when(span["kind"] == "ip", span["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(span["kind"] == "card", card)
            .when(span["kind"] == "phone", F.length(digits).between(9, 15))
            .otherwise(False))


def _votes(span: Column) -> Column:
    """Each labeler's vote: 1 for personal data, -1 against, 0 for none."""
    value, kind = span["value"], span["kind"]
    digits = F.length(_digits(value))
    form = (F.when(span["exact"], 1)
            .when((kind == "card") & digits.between(13, 16), 1)
            .when((kind == "secret") & value.rlike("^(?:[0-9a-f]{32,}|(?=.*[a-z])(?=.*[A-Z]).{20,})$"), 1)
            .otherwise(-1))
    known = (F.when(kind == "card", F.when(value.rlike(KNOWN_PREFIXES["card"]), 1).otherwise(-1))
             .when((kind == "secret") & value.rlike(KNOWN_PREFIXES["secret"]), 1)
             .when((kind == "ip") & value.rlike(r"^(?:0|127|255)\."), -1)
             .otherwise(0))
    context = (F.when(span["before"].rlike(CUES), 1)
               .when(span["before"].rlike(COUNTER_CUES), -1).otherwise(0))
    return F.struct(form.alias("form"), known.alias("gazetteer"), context.alias("context"))


def _features(span: Column) -> Column:
    """What the classifier sees of a candidate, as short strings from a fixed set."""
    length = F.least(F.floor(F.length(span["value"]) / 4), F.lit(16)).cast("string")
    quoted = span["before"].rlike("[\"'=:]\\s*$").cast("string")
    spaced = span["value"].rlike("[ -]").cast("string")
    return F.array(F.concat(F.lit("kind "), span["kind"]),
                   F.concat(F.lit("length "), span["kind"], F.lit(" "), length),
                   F.concat(F.lit("quoted "), quoted), F.concat(F.lit("spaced "), span["kind"], spaced),
                   *[F.concat(F.lit(f"{v} "), span["votes"][v].cast("string")) for v in VOTERS])


def find_candidates(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The `keep` columns and `spans`: every match with its votes, features and whether it is exact."""
    whole = F.coalesce(F.col(text), F.lit(""))
    has_digit = whole.rlike("[0-9]")
    trying = {"email": F.contains(whole, F.lit("@")), "phone": F.contains(whole, F.lit("+"))}
    found = F.concat(*[_matches(whole, kind, trying.get(kind, has_digit)) for kind in _FOUND])
    exact = F.transform(found, lambda s: s.withField("exact", _is_exact(s)))
    voted = F.transform(exact, lambda s: s.withField("votes", _votes(s)))
    return documents.select(*keep, F.transform(
        voted, lambda s: s.withField("features", _features(s))).alias("spans"))


def vote_reliabilities(patterns: DataFrame) -> dict[str, list[float]]:
    """Expectation-maximisation over vote patterns (a column for each voter, and n).

    Returns, for each voter and vote ("form 1"), its probability in personal data and in other
    candidates, and "prior".  Starts from the majority vote.
    """
    total = sum((F.col(v) for v in VOTERS), F.lit(0))
    belief = F.when(total > 0, 0.9).when(total < 0, 0.1).otherwise(0.5)
    rates: dict[str, list[float]] = {}
    for _ in range(_STEPS):
        weighed = patterns.withColumn("p", belief)
        sums = [F.sum(F.when(F.col(v) == vote, F.col("n") * side).otherwise(0.0)).alias(f"{v} {vote} {k}")
                for v in VOTERS for vote in (-1, 0, 1) for k, side in ((1, F.col("p")), (0, 1 - F.col("p")))]
        row = weighed.agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("p")).alias("personal"),
                          *sums).first()
        if not row["all"]:
            return {}
        sizes = {1: row["personal"], 0: row["all"] - row["personal"]}
        rates = {f"{v} {vote}": [(row[f"{v} {vote} {k}"] + 0.1) / (sizes[k] + 0.3) for k in (1, 0)]
                 for v in VOTERS for vote in (-1, 0, 1)}
        rates["prior"] = [(sizes[k] + 1) / (row["all"] + 2) for k in (1, 0)]
        belief = vote_belief(rates, {v: F.col(v) for v in VOTERS})
    return rates


def vote_belief(rates: dict[str, list[float]], votes: dict[str, Column]) -> Column:
    """The probability of personal data given the votes."""
    odds = F.lit(rates["prior"][0] / rates["prior"][1])
    for v, vote in votes.items():
        ratio = {k: rates[f"{v} {k}"][0] / rates[f"{v} {k}"][1] for k in (-1, 0, 1)}
        odds = odds * F.when(vote == 1, ratio[1]).when(vote == -1, ratio[-1]).otherwise(ratio[0])
    return odds / (odds + 1)


def train_classifier(candidates: DataFrame) -> dict[str, float]:
    """Log-odds for each feature of the candidates in `spans`, learned from the labelers' votes.

    Only counts of vote patterns and features, of which there is a fixed number, leave Spark.
    """
    spans = candidates.select(F.explode("spans").alias("s")).select(
        *[F.col(f"s.votes.{v}").alias(v) for v in VOTERS], F.col("s.features").alias("features"))
    patterns = stored(spans.groupBy(*VOTERS, "features").agg(F.count("*").alias("n")), "votes")
    rates = vote_reliabilities(patterns)
    if not rates:
        return {}
    p = vote_belief(rates, {v: F.col(v) for v in VOTERS})
    sides = patterns.withColumn("p", p).select("p", "n", F.explode("features").alias("feature"))
    counts = sides.groupBy("feature").agg(
        F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum(F.col("n") * (1 - F.col("p"))).alias("no"))
    rows = counts.withColumn("weight", F.log((F.col("yes") + 0.5) / (F.col("no") + 0.5))).collect()
    base = rates["prior"][0] / rates["prior"][1]
    weights = {r["feature"]: r["weight"] for r in rows}
    shift = F.lit(base)
    weights["prior"] = patterns.sparkSession.range(1).select(F.log(shift)).first()[0]
    return weights


def _likely(span: Column, weights: dict[str, float]) -> Column:
    """Naive Bayes: the prior's log-odds plus each feature's evidence beyond it, averaged over features."""
    prior = weights.get("prior", 0.0)
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    evidence = F.aggregate(span["features"], F.lit(0.0), lambda total, name: total + F.coalesce(
        F.element_at(table, name), F.lit(prior)) - F.lit(prior))
    return evidence + F.lit(prior) > 0


def find_personal_data(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The `keep` columns with `exact` and `spans`: arrays of (start, end, kind) in code points.

    `exact` holds the emails, IP addresses, card and phone numbers by pattern, `spans` those and
    what the classifier adds: candidates it finds likely that touch no exact one.  Both are in
    order of start, then of kind.  Null reads as the empty text and has no spans.  Repeated rows
    each give a row; other columns are ignored.
    """
    candidates = stored(find_candidates(documents, keep, text), "personal-candidates")
    weights = train_classifier(candidates)
    kinds = F.array(*map(F.lit, _FOUND))

    def plain(spans: Column) -> Column:
        ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"),
            s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.transform(ranked, lambda s: F.struct(s["start"], s["end"], s["kind"]))

    exact = candidates.withColumn("exact", F.filter("spans", lambda s: s["exact"]))
    added = F.filter("spans", lambda s: ~s["exact"] & _likely(s, weights) & ~F.exists(
        "exact", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))) if weights else F.col("exact")
    every = F.concat("exact", added) if weights else F.col("exact")
    return exact.select(*keep, plain(F.col("exact")).alias("exact"), plain(every).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(kind: str) -> Column:
    """The number of exact spans of a kind."""
    return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long")
