"""Personal data in texts: fixed formats, and further candidates that boosted trees select.

Email addresses, IP addresses, payment cards and phone numbers of the usual formats are always found. Beside
them, broad generators propose everything that resembles a number or an address; their spans may overlap the
others. Gradient-boosted trees learn from format and surroundings which candidates are personal data. Their
examples are known spans rewritten as people also write them (phone numbers without country code, addresses with
"[at]"), against what can be neither. A threshold calibrated for a wanted precision selects what is added.

Everything is built from DataFrame functions. Patterns match possessively and begin only where a match can
begin, so long runs of digits or letters take linear time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.session import stored


#: Kind, pattern, and a test that texts pass which can have a match.
FORMATS = [
    ("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    ("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9][ -]?[0-9]"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
]
GENERATORS = [
    ("number", r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ()./-]{0,2}[0-9])++", r"[0-9]"),
    ("address", r"(?<![\w.+-])[\w.+-]++ ?(?:@|[\[(]at[\])]) ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+", r"@|[\[(]at[\])]"),
]
KINDS = [kind for kind, _, _ in FORMATS + GENERATORS]
CONTEXT = 16
FEATURES = ["length", "digits", "gaps", "marks", "letters", "plus", "brackets", "glued", "assigned", "named", "closed", "is_address", "date", "announced", "dotted", "otherwise", "ordinary"]
DATE = r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)?[0-9]{2})(?![0-9])"
#: Words before a phone number.
ANNOUNCED = r"(?i)(?<!\p{L})(?:tel|telefon|telefono|telephone|t\x{e9}l\x{e9}phone|tel\x{e9}fono|phone|fon|mobile?|m\x{f3}vil|cell|call|fax)(?!\p{L})[^0-9]*$"
#: Words before a number of another kind, in English, German, French and Spanish.
OTHERWISE = (r"(?i)(?<!\p{L})(?:isbn|issn|doi|pages?|pp|vol|chapter|section|invoice|order|bill|receipt|serial|article|item|case|code|version|account|"
             r"seiten?|rechnung|bestellung|konto|facture|commande|compte|p\x{e1}ginas?|factura|pedido|cuenta)(?: (?:no|nr|number|id))?[^\p{L}0-9]*$")
#: Ranges and numbered papers (1234-5678, 12/34), and book numbers.
PAIR = "^(?:" + "|".join(f"[0-9]{{{n}}}[/-][0-9]{{{n}}}" for n in range(2, 8)) + ")$"
BOOK = r"^97[89](?:[ -]?[0-9]){10}$"
DOTTED = r"(?:\.|[\[(]dot[\])]) ?\p{L}[\w-]+$"


def matches(text: Column, kind: str, pattern: str, test: str) -> Column:
    """The matches of a pattern in order, each with what lies between it and the one before."""
    between = F.split(text, pattern, -1)
    pair = lambda gap, hit: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), F.length(hit).alias("size"), hit.alias("hit"),
                                     F.left(gap, F.lit(CONTEXT)).alias("head"), F.right(gap, F.lit(CONTEXT)).alias("before"))
    pairs = F.zip_with(between, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), pair)
    possible = F.contains(text, F.lit(test)) if test == "@" else text.rlike(test)
    return F.when(possible, pairs).otherwise(F.array().cast("array<struct<kind: string, gap: int, size: int, hit: string, head: string, before: string>>"))


def luhn(digits: Column) -> Column:
    """Whether the last digit of a number is its check digit."""
    def part(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), part), F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: Column, hit: Column) -> Column:
    """Whether a match of a fixed format is what it looks like."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    count = F.length(digits)
    part = lambda x: F.regexp_replace(x, "^0+(?=.)", "")
    octets = F.forall(F.split(hit, r"\."), lambda x: (F.length(part(x)) <= 3) & (F.left(part(x), F.lit(3)).cast("int") <= 255))
    return F.coalesce(F.when(kind == "email", True).when(kind == "ip", octets)
                      .when(kind == "card", F.when(count.between(12, 19), luhn(digits)).otherwise(False))
                      .when(kind == "phone", count.between(9, 15)), F.lit(False))


def located(docs: DataFrame) -> DataFrame:
    """Every match in ``docs`` (``doc_id``, ``text``) with its place; one row without a match for each document.

    ``known`` marks valid matches of the fixed formats, ``covered`` candidates that overlap one.
    """
    text = F.col("text")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    found = rows.select("doc_id", "row",
                        F.posexplode(F.concat(F.array(F.struct(F.lit(None).cast("string").alias("kind"), F.lit(0).alias("gap"), F.lit(0).alias("size"),
                                                               F.lit(None).cast("string").alias("hit"), F.lit("").alias("head"), F.lit("").alias("before"))),
                                              *(matches(text, *x) for x in FORMATS + GENERATORS))).alias("n", "m")).select("doc_id", "row", "n", "m.*")
    order = Window.partitionBy("row", "kind").orderBy("n")
    stop = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = (found.withColumn("stop", stop).withColumn("after", F.lead("head").over(order))
              .filter("hit is not null or kind is null").withColumn("start", F.col("stop") - F.col("size"))
              .withColumn("known", valid(F.col("kind"), F.col("hit"))))
    place = Window.partitionBy("row").orderBy("start", F.col("known").desc())
    earlier = F.max(F.when(F.col("known"), F.col("stop"))).over(place.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(F.col("known"), F.col("start"))).over(place.rowsBetween(1, Window.unboundedFollowing))
    return placed.withColumn("covered", F.coalesce(earlier > F.col("start"), F.lit(False)) | F.coalesce(later < F.col("stop"), F.lit(False))).select(
        "row", "doc_id", "kind", "start", "stop", "hit", "before", "after", "known", "covered")


def featured(candidates: DataFrame) -> DataFrame:
    """Candidates with their format and surroundings as numbers."""
    hit, before, after = F.col("hit"), F.col("before"), F.coalesce("after", F.lit(""))
    count = lambda pattern: F.regexp_count(hit, F.lit(pattern)).cast("double")
    flag = lambda test: test.cast("int").cast("double")
    values = [F.length(hit).cast("double"), count("[0-9]"), count(" "), count("[./-]"), count(r"\p{L}"), flag(hit.startswith("+")), count(r"[()\[\]]"),
              flag(before.rlike(r"[\p{L}0-9_]$")), flag(before.rlike("[=\"']\\s*$")), flag(before.rlike(r"\p{L}\s*:\s*$")),
              flag(after.rlike(r"^[\p{L}0-9_\"']")), flag(F.col("kind") == "address"),
              flag(hit.rlike(DATE)), flag(before.rlike(ANNOUNCED)), flag(hit.rlike(DOTTED)),
              flag(before.rlike(OTHERWISE)), flag(hit.rlike(PAIR) | hit.rlike(BOOK))]
    return candidates.withColumns(dict(zip(FEATURES, values)))


def impossible() -> Column:
    """Whether a candidate can be neither a phone number nor an email address."""
    hit, before, after = F.col("hit"), F.col("before"), F.coalesce("after", F.lit(""))
    digits = F.regexp_count(hit, F.lit("[0-9]"))
    plain = hit.rlike(r"^[1-9][0-9]*(?:\.[0-9]+)?$") & ~before.rlike(ANNOUNCED)  # an amount or the number of something
    other = (before.rlike(OTHERWISE) | hit.rlike(PAIR) | hit.rlike(BOOK)) & ~before.rlike(ANNOUNCED)
    part = before.rlike(r"[\p{L}0-9_=#$€£]$") | after.rlike(r"^[\p{L}0-9_]")
    number = ~digits.between(7, 15) | hit.rlike(DATE) | hit.rlike(r"^[0-9]+(?:\.[0-9]+){3}$") | plain | other | part
    return F.when(F.col("kind") == "address", ~hit.rlike(DOTTED)).otherwise(number)


def examples(found: DataFrame) -> DataFrame:
    """Labelled candidates: known phone numbers and email addresses in other spellings, and impossible ones.

    Candidates that could be personal data have no label, however common they are.
    """
    hit = F.col("hit")
    local = F.regexp_replace(hit, r"^\+[0-9]{1,3}(?=[ (.-])[ .-]*|^\+", "")
    bare = F.regexp_replace(local, "[()]", "")
    host = lambda dot: F.regexp_replace(F.substring_index(hit, "@", -1), r"\.", dot)
    name = F.substring_index(hit, "@", 1)
    example = lambda text, label: F.struct(text.alias("hit"), F.lit(label).alias("label"))
    phones = F.array(example(F.substring(hit, 2, 99), 1.0), example(local, 1.0), example(bare, 1.0),
                     example(F.regexp_replace(bare, "[ .-]+", "-"), 1.0), example(F.regexp_replace(local, r"^.*\) ?", ""), 1.0),
                     example(F.right(hit, F.lit(4)), 0.0), example(F.repeat(F.regexp_replace(hit, "[^0-9]", ""), F.lit(2)), 0.0))
    addresses = F.array(example(F.concat(name, F.lit(" [at] "), host(" [dot] ")), 1.0), example(F.concat(name, F.lit("(at)"), host(".")), 1.0),
                        example(F.concat(name, F.lit(" (at) "), host("(dot)")), 1.0), example(F.concat_ws("@", name, F.substring_index(host("."), ".", 1)), 0.0))
    rewritten = (found.filter("known and kind in ('phone', 'email')")
                 .select(F.when(F.col("kind") == "phone", "number").otherwise("address").alias("kind"), "before", "after",
                         F.explode(F.when(F.col("kind") == "phone", phones).otherwise(addresses)).alias("x")).select("kind", "x.hit", "before", "after", "x.label"))
    others = found.filter(F.col("kind").isin("number", "address") & ~F.col("covered")).filter(impossible())
    return rewritten.union(others.select("kind", "hit", "before", "after", F.lit(0.0)))


def weighed(labelled: DataFrame, most: float = 10_000.0) -> DataFrame:
    """All examples, those with equal features as one row: ``n`` of them, with their ``weight``.

    An example weighs 1, or less where its label would weigh over ``most`` in all, so that a very common label doesn't
    outweigh the other. The examples are dealt into two halves by a hash.
    """
    half = F.pmod(F.xxhash64("hit", "before", "after"), F.lit(2))
    alike = stored(featured(labelled).groupBy(*FEATURES, "label", half.alias("half")).agg(F.count("*").alias("n")), "candidates")
    sizes = alike.groupBy("label").agg(F.sum("n").alias("size"))
    return alike.join(F.broadcast(sizes), "label").withColumn("weight", F.col("n") * F.least(F.lit(1.0), most / F.col("size")))


def selected(found: DataFrame, precision: float = 0.98) -> DataFrame:
    """The candidates in ``found`` that are likely personal data but overlap no known span.

    Trees are trained on each half of the examples and judged by the other half: their threshold is the lowest chance
    from which up at least ``precision`` of it are personal data. What both select counts, so every example takes part in
    both. Without known phone numbers and email addresses there is nothing to learn from, and none is selected.
    """
    candidates = found.filter(F.col("kind").isin("number", "address") & ~F.col("covered")).filter(~impossible())
    taught = weighed(examples(found))
    halves = [x.half for x in taught.groupBy("half").agg(F.count_distinct("label").alias("labels")).filter("labels = 2").collect()]
    if not halves:
        return candidates.filter(F.lit(False))
    trees = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=11, weightCol="weight")])
    chance = F.round(vector_to_array("probability")[1], 2)
    likely = featured(candidates)
    for half in sorted(halves):
        model = trees.fit(taught.filter(F.col("half") == half))
        bins = (model.transform(taught.filter(F.col("half") != half)).groupBy(chance.alias("chance"))
                .agg(F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("n")).orderBy(F.desc("chance")).collect())
        good = n = 0.0
        threshold = 2.0
        for x in bins:  # at most 101
            good, n = good + x.good, n + x.n
            threshold = x.chance if good >= precision * n else threshold
        likely = model.transform(likely).filter(chance >= F.greatest(F.lit(threshold), F.lit(0.5))).select(*found.columns, *FEATURES)
    return likely.select(found.columns)


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the matches of the fixed formats;
    ``base``, these as ``kind:start:end`` joined with commas; and ``spans``, the same with the selected
    candidates (kinds ``number`` and ``address``). Places count code points, ends are exclusive. Null texts
    count as empty, and rows that repeat an id get a row each.
    """
    found = stored(located(docs), "personal_data")
    added = selected(found).withColumn("added", F.lit(True))
    spans = found.filter("known or kind is null").withColumn("added", F.lit(False)).union(added)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "stop").alias("text"))
    joined = lambda test: F.concat_ws(",", F.transform(F.array_sort(F.collect_list(F.when(test, span))), lambda x: x["text"]))
    counts = [F.count(F.when(F.col("known") & (F.col("kind") == kind), 1)).alias(f"n_{kind}") for kind, _, _ in FORMATS]
    return (spans.groupBy("row", "doc_id").agg(*counts, joined(F.col("known")).alias("base"), joined(F.col("known") | F.col("added")).alias("spans"))
            .drop("row"))
