"""Personal data scan: fixed patterns, and candidates judged by boosted trees.

Fixed patterns find e-mail addresses, IPv4 addresses, card numbers and international
phone numbers.  Addresses written with "at" and "dot" in brackets are unmistakable and
need no judgement.  A generator with high recall proposes further digit groups, such as
national phone numbers, and gradient-boosted trees score them by their format and context.

The trees learn from the whole corpus, in which equal examples become one with a weight.  Positive examples are its international phone numbers
in their own context, rewritten to national forms.  Negative ones are the proposals that no
fixed pattern covers, without those that follow a word such as "phone" and are no date:
these may well be national numbers.  The threshold is the least score at which the
examples not trained on reach ``PRECISION``.

Everything runs as SQL expressions; the trained trees become one too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.sources.tables import load

KINDS = ("email", "ip", "card", "phone", "number", "address")
PRECISION = 0.99

# A mark takes the place of each separator between two members of a number or domain, so
# that patterns need character runs only: these take linear time and no deep recursion.
_MARK = "\u0001"
_DOMAIN = "A-Za-z0-9-"
_LOCAL = "A-Za-z0-9._%+" + _MARK + "-"
_EMAIL = f"(?:(?<![{_LOCAL}])|\\G)[{_LOCAL}]++@[{_DOMAIN}]++{_MARK}[{_DOMAIN}{_MARK}]++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_IP_PART = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
_CARD = f"[0-9][0-9{_MARK}]++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_ADDRESS = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,40}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{2,40}+ ?[\[(]dot[\])] ?[A-Za-z]{2,10}"

_DATE = r"^(?:(?:19|20)[0-9]{2}[.-][0-9]{1,2}[.-][0-9]{1,2}|[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)[0-9]{2})(?![0-9])"

_SPANS = "array<struct<start:int,end:int,value:string>>"


def _marked(text: Column, separators: str, members: str) -> Column:
    """``text``, equally long, with a mark for each separator between two members."""
    return F.regexp_replace(F.translate(text, _MARK, "\u0002"), f"(?<=[{members}])[{separators}](?=[{members}])", _MARK)


def _found(text: Column, pattern: str) -> Column:
    """Start, end (exclusive, in code points) and value of every match, from left to right."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    listed = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = lambda done, x: F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + x["gap"]
    add = lambda done, x: F.when(x["value"].isNull(), done).otherwise(F.concat(done, F.array(F.struct(
        start(done, x).alias("start"), (start(done, x) + F.length(x["value"])).alias("end"), x["value"].alias("value")))))
    return F.aggregate(listed, F.array().cast(_SPANS), add)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def fixed_spans(text: Column) -> dict[str, Column]:
    """Matches of the fixed patterns that pass their checks, by kind."""
    none = F.array().cast(_SPANS)
    has_digit = text.rlike("[0-9]")
    count = lambda s: F.length(_digits(s["value"]))
    return {
        "email": F.when(F.contains(text, F.lit("@")), _found(_marked(text, ".", _DOMAIN), _EMAIL)).otherwise(none),
        "ip": F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(_found(text, _IP), lambda s: F.forall(
            F.split(s["value"], r"\."), lambda part: part.rlike(_IP_PART)))).otherwise(none),
        "card": F.when(has_digit, F.filter(_found(_marked(text, " -", "0-9"), _CARD), lambda s: count(s).between(13, 19)
                                           & F.call_function("luhn_check", _digits(s["value"])))).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(_found(text, _PHONE), lambda s: count(s).between(9, 15))).otherwise(none),
    }


def proposals(text: Column) -> dict[str, Column]:
    """Spans that may be personal data: digit groups of phone-number length, and spelled-out addresses."""
    none = F.array().cast(_SPANS)
    trimmed = lambda s: F.struct((s["end"] - F.length(F.ltrim(F.translate(s["value"], "().-", "    ")))).alias("start"),
                                 (s["start"] + F.length(F.rtrim(F.translate(s["value"], "().-", "    ")))).alias("end"), s["value"].alias("value"))
    numbers = F.filter(F.transform(_found(text, r"[0-9 ().-]{7,}+"), trimmed), lambda s: F.length(_digits(s["value"])).between(7, 15))
    return {"number": F.when(text.rlike("[0-9][0-9 ().-]{5,}"), numbers).otherwise(none),
            "address": F.when(text.rlike(r"[\[(]at[\])]"), _found(text, _ADDRESS)).otherwise(none)}


#: Names of the features, in the order the trees know them.
FEATURES = ("length", "digits", "groups", "longest_group", "dots", "dashes", "parentheses", "letter_before", "letter_after",
            "contact_word", "card_word")


def features(text: Column, span: Column) -> list[Column]:
    """Format of a proposed span and the words around it, as numbers."""
    value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    flag = lambda x: x.cast("double")
    return [F.length(value).cast("double"), F.length(_digits(value)).cast("double"), F.size(groups).cast("double"),
            F.coalesce(F.array_max(F.transform(groups, lambda g: F.length(g))), F.lit(0)).cast("double"),
            *[F.regexp_count(value, F.lit(p)).cast("double") for p in (r"\.", "-", "[()]")],
            flag(before.rlike(r"\p{L}$")), flag(after.rlike(r"^\p{L}")),
            flag(before.rlike("(?i)(tel|phone|mobile|call|fax|mail|contact)")), flag(before.rlike("(?i)(card|visa|account|iban)"))]


def _tree(node, values: Column) -> Column:
    """A trained tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(values[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), values)).otherwise(_tree(node.rightChild(), values))


def _margin(model: GBTClassificationModel, values: Column) -> Column:
    trees = [_tree(tree._call_java("rootNode"), values) * float(weight) for tree, weight in zip(model.trees, model.treeWeights)]
    return reduce(lambda a, b: a + b, trees)


def _apart(span: Column, spans: Column) -> Column:
    """Whether a span overlaps none of ``spans``."""
    return ~F.exists(spans, lambda f: (f["start"] < span["end"]) & (span["start"] < f["end"]))


def _example(text: Column, span: Column, value: Column, label: int) -> Column:
    """``value`` in the place of a span, with as much of the text around it as ``features`` looks at."""
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    return F.struct(F.concat(before, value, F.substring(text, span["end"] + 1, F.lit(1))).alias("text"), F.length(before).alias("start"),
                    (F.length(before) + F.length(value)).alias("end"), value.alias("value"), F.lit(float(label)).alias("label"))


def _national(phone: Column) -> list[Column]:
    """An international phone number without its country code, and with a leading zero instead."""
    rest = F.regexp_replace(phone, r"^\+(?:[0-9]{1,3}(?![0-9])|[0-9]{2})[ .-]*", "")
    return [rest, F.regexp_replace(rest, r"^(\(?)0?", "$10")]


def train(docs: DataFrame, text: str = "text") -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees for proposals, and the margin from which a proposal is redacted.

    Returns None if the corpus has not both kinds of examples or no margin is precise enough.
    """
    body = F.col("text")
    fixed = fixed_spans(body)
    rows = (docs.select(F.col(text).alias("text")).where(body.rlike("[0-9][0-9 ().-]{5,}"))
            .withColumn("phones", fixed["phone"]).withColumn("fixed", F.concat("phones", *[fixed[k] for k in ("email", "ip", "card")])))
    cut = lambda s: F.substring(body, s["start"] + 1, s["end"] - s["start"])
    others = F.transform(F.filter(proposals(body)["number"], lambda s: _apart(s, F.col("fixed"))), lambda s: _example(body, s, cut(s), 0))
    phones = F.flatten(F.transform("phones", lambda s: F.array(*[_example(body, s, v, 1) for v in _national(s["value"])])))
    listed = rows.select(F.explode(F.concat(others, phones)).alias("x")).where(F.length(_digits(F.col("x.value"))).between(7, 15))
    told = listed.select(F.array(*features(F.col("x.text"), F.col("x"))).alias("values"), "x.label", F.col("x.value").rlike(_DATE).alias("date"))
    sure = (F.col("label") == 1) | F.col("date") | (F.col("values")[FEATURES.index("contact_word")] == 0)
    # The features are small whole numbers, so there are few different examples, however large the corpus.
    examples = (told.where(sure).select("values", "label", (F.rand(seed=1) < 0.7).alias("learn"))
                .groupBy("values", "label", "learn").agg(F.count("*").cast("double").alias("weight")))
    named = examples.select("label", "learn", "weight", *[F.col("values")[i].alias(name) for i, name in enumerate(FEATURES)])
    table = stored(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(named)
                   .select("label", "learn", "weight", "features"), "proposal-features")
    learn, judge = table.where("learn"), table.where("NOT learn")
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxDepth=3, maxIter=8, seed=1, weightCol="weight").fit(learn)
    margins = model.transform(judge).select("label", "weight", vector_to_array("rawPrediction")[1].alias("raw"))
    steps = margins.groupBy((F.floor(F.col("raw") * 100) / 100).alias("margin")).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy(F.desc("margin")).collect()
    right = total = 0
    best = None
    for step in steps:
        right, total = right + step["right"], total + step["n"]
        if total >= 20 and right >= PRECISION * total:
            best = step["margin"]
    return None if best is None else (model, float(best))


def find_personal_data(docs: DataFrame, text: str = "text", to: str = "personal_data") -> DataFrame:
    """``docs`` with column ``to``: kind, start, end (exclusive, in code points) and value of
    every span, by kind and start.

    Spans of different fixed kinds may overlap; proposals that overlap a fixed span are
    left to it.  Null texts have none.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trained = train(docs, text)
    fixed = fixed_spans(body)
    labelled = lambda kind, spans: F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    spans = F.concat(*[labelled(kind, found) for kind, found in fixed.items()])
    rows = docs.withColumn("_spans", spans)
    proposed = proposals(body)
    apart = lambda found: F.filter(found, lambda s: _apart(s, F.col("_spans")))
    more = [labelled("address", apart(proposed["address"]))]
    if trained:
        model, least = trained
        # One-element arrays hold the features, so that they are computed once for all trees.
        score = lambda s: F.element_at(F.transform(F.array(F.array(*features(body, s))), lambda values: _margin(model, values)), 1)
        more.insert(0, labelled("number", F.filter(apart(proposed["number"]), lambda s: score(s) >= least)))
    rows = rows.withColumn("_spans", F.concat("_spans", *more))
    restored = F.transform("_spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                        F.substring(body, s["start"] + 1, s["end"] - s["start"]).alias("value")))
    return rows.withColumn(to, restored).drop("_spans")


def redact(docs: DataFrame, text: str = "text", spans: str = "personal_data") -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; of overlapping spans, the first counts."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(F.concat(
        a["done"], F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("done"), s["end"].alias("at")))
    return docs.withColumn(text, F.aggregate(by_start, begin, step, lambda a: F.concat(a["done"], F.substring(F.col(text), a["at"] + 1, F.length(text)))))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest of the fixed-pattern spans and all spans of every document."""
    docs = find_personal_data(load(spark, data_dir, "documents").select("doc_id", "text"), to="found")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:4]],
                       F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*KINDS[:4]))), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
