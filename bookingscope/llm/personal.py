"""Find personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict rules find the plain forms. Beside them, loose generators propose
whatever might be such a datum in a less usual form (``name [at] host [dot] org``,
``10[.]0[.]0[.]7``, a card number cut by points, a phone number without a plus).
Boosted trees judge the proposals by their format and by the text around them,
and each kind has a threshold set on examples that the trees have not seen.
All of it is columns and Spark ML; texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.session import materialize

KINDS = ("email", "ip", "card", "phone")

#: What the strict rules match, from left to right without overlap. Runs are matched possessively and only from their
#: start (or where the last match ended), which finds the same spans but takes linear time on endless runs.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What might be one: letters of any script, bracketed signs, and up to three separators between digits.
LOOSE = {
    "email": r"(?:(?<![\p{L}\p{N}._%+-])|\G)[\p{L}\p{N}._%+-]++(?:@|\x20?[(\[{]\x20?(?i:at|@)\x20?[)\]}]\x20?)[\p{L}\p{N}-]++"
             r"(?:(?:\.|\x20?[(\[{]\x20?(?i:dot|\.)\x20?[)\]}]\x20?)[\p{L}\p{N}-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:\x20?[(\[]?[.,][)\]]?\x20?[0-9]{1,3}+){3}+(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20.,/_-]{0,3}+[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9])[+(]?[0-9](?:[\x20().,/-]{0,3}+[0-9]){6,14}+(?![0-9])",
}
#: A number of at most 255, leading zeros allowed.
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Characters of context kept on each side.
CONTEXT = 24

#: Made-up formats that the trees learn from: kind, whether it is personal data, format. # is a digit (of a card number
#: that passes its check, for cards that are personal data), N a number up to 255, W a word.
FORMATS = [
    ("email", True, "W@W.W"), ("email", True, "W.W@W.W"), ("email", True, "W [at] W [dot] W"), ("email", True, "W(at)W.W"), ("email", True, "W.W [at] W.W"),
    ("email", True, "W (at) W (dot) W"), ("email", True, "é.W@W.W"), ("email", True, "W@ü-W.W"), ("email", False, "W (at) #.#"), ("email", False, "W [at] ##.##"),
    ("email", False, "#@#.##"), ("email", False, "é@#.#"), ("email", False, "ß (at) #.#.#"),
    ("ip", True, "N.N.N.N"), ("ip", True, "N[.]N[.]N[.]N"), ("ip", True, "N.N.N[.]N"), ("ip", True, "N . N . N . N"), ("ip", True, "N(.)N(.)N(.)N"),
    ("ip", False, "#,###,###,###"), ("ip", False, "##,###,###,###"), ("ip", False, "#, #, #, #"), ("ip", False, "##, ##, ##, ##"), ("ip", False, "#.#, #.#"),
    ("ip", False, "###.###,###.##"), ("ip", False, "##.##, ##.##"), ("ip", False, "9##.9##.9##.9##"),
    ("card", True, "################"), ("card", True, "#### #### #### ####"), ("card", True, "####.####.####.####"), ("card", True, "####  ####  ####  ####"),
    ("card", True, "#### - #### - #### - ####"), ("card", True, "####/####/####/####"), ("card", True, "####_####_####_####"), ("card", True, "####.######.#####"),
    ("card", False, "################"), ("card", False, "####.####.####.####"), ("card", False, "#,###,###,###,###"), ("card", False, "20##-##-## ##.##.##"),
    ("card", False, "978-#-####-####-#"), ("card", False, "#.#, #.#, #.#, #.#, #.#, #.#, #.#"), ("card", False, "##, ##, ##, ##, ##, ##, ##"), ("card", False, "###.### ###.### ###.###"),
    ("phone", True, "+# (###) ###-####"), ("phone", True, "(###) ###-####"), ("phone", True, "###-###-####"), ("phone", True, "###.###.####"), ("phone", True, "0### ######"),
    ("phone", True, "00## ## ########"), ("phone", True, "0## ## ## ## ##"), ("phone", True, "0###/#######"), ("phone", True, "+##/###/######"),
    ("phone", False, "##########"), ("phone", False, "#######"), ("phone", False, "20##-##-##"), ("phone", False, "##/##/20##"), ("phone", False, "##.##.20##"),
    ("phone", False, "20##-20##"), ("phone", False, "#,###,###"), ("phone", False, "#,###,###.##"), ("phone", False, "#.######"), ("phone", False, "####-####"),
    ("phone", False, "##, ##, ##, ##"), ("phone", False, "20##, 20##"), ("phone", False, "20##-##-## ##"), ("phone", False, "978-#-####-####-#"), ("phone", False, "(20##), ###-###"), ("phone", False, "N.N.N.N"),
    ("phone", False, "####.####.####"),
]
#: Words before a datum that hint at its kind, and such that hint at some other number, in four languages.
HINTS = {
    "email": ["mail", "contact", "kontakt", "correo", "courriel"], "ip": ["ip", "host", "server", "address"], "card": ["card", "visa", "karte", "carte", "tarjeta"],
    "phone": ["phone", "call", "tel", "fax", "mobil", "telefon", "telefono"], "other": ["order", "page", "version", "isbn", "total", "id", "date", "serial", "token"],
}


def find(text: Column, pattern: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def adds_up(digits: Column) -> Column:
    """Whether a card number's check digit fits."""
    return F.call_function("luhn_check", digits)


def spans(documents: DataFrame) -> DataFrame:
    """All matches of the strict rules and the loose generators in ``documents`` (doc_id, text).

    Returns row (a number for each input row), doc_id, kind, strict, value,
    before, after, start and end (in code points, end exclusive). A row without
    matches, or with a null text, has one line with a null kind.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digits, signs = text.rlike("[0-9]"), text.contains("@")
    needs = {("email", True): signs, ("email", False): signs | text.rlike(r"[(\[{]\x20?(?i:at)\x20?[)\]}]"), ("phone", True): digits & text.contains("+")}
    none = F.array().cast("array<string>")
    rules = [(kind, strict, rule[kind]) for strict, rule in ((True, STRICT), (False, LOOSE)) for kind in KINDS]
    found = F.array(*(F.struct(F.lit(i).alias("rule"), F.when(needs.get(r[:2], digits), find(text, r[2])).otherwise(none).alias("values")) for i, r in enumerate(rules)))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id"), text.alias("text"), found.alias("found"))
    rows = rows.select("row", "doc_id", "text", F.explode_outer(F.filter("found", lambda x: F.size(x["values"]) > 0)).alias("found"))
    # The pieces between the matches give their places: no function tells where a match stands.
    gaps = F.coalesce(*(F.when(F.col("found.rule") == i, F.split("text", r[2])) for i, r in enumerate(rules)))
    rows = rows.select("row", "doc_id", F.col("found.rule").alias("rule"), F.col("found.values").alias("values"), gaps.alias("gaps"))
    rows = rows.select("row", "doc_id", "rule", F.explode_outer(F.transform("values", lambda value, i: F.struct(
        i.alias("nth"), value.alias("value"), F.char_length(F.get("gaps", i)).alias("gap"), F.right(F.get("gaps", i), F.lit(CONTEXT)).alias("before"),
        F.left(F.get("gaps", i + 1), F.lit(CONTEXT)).alias("after")))).alias("at"))
    so_far = Window.partitionBy("row", "rule").orderBy("at.nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.char_length("at.value")
    rows = rows.withColumn("end", F.sum(F.col("at.gap") + size).over(so_far).cast("long"))
    return rows.select(
        "row", "doc_id", F.element_at(F.array(*(F.lit(r[0]) for r in rules)), F.col("rule") + 1).alias("kind"), (F.col("rule") < len(KINDS)).alias("strict"),
        "at.value", "at.before", "at.after", (F.col("end") - size).alias("start"), "end")


def valid(kind: Column, value: Column) -> Column:
    """Whether a strict match also passes the check of its kind: parts up to 255, card digits that add up, enough digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(kind == "card", F.char_length(digits).between(13, 19) & adds_up(digits))
            .when(kind == "phone", F.char_length(digits).between(9, 15)).otherwise(kind == "email"))


def features() -> dict[str, Column]:
    """What the trees see of a candidate (kind, value, before, after): its format and the text around it."""
    value, before, after = F.col("value"), F.lower(F.col("before")), F.col("after")
    digits, groups = F.regexp_replace(value, "[^0-9]", ""), F.transform(find(value, "[0-9]+"), F.char_length)
    tail = F.regexp_extract(value, r"(\p{L}+)$", 1)

    def count(chars: str) -> Column:
        return F.char_length(value) - F.char_length(F.regexp_replace(value, chars, ""))

    columns = {f"is_{kind}": F.col("kind") == kind for kind in KINDS} | {
        "digits": F.char_length(digits), "groups": F.size(groups), "first": F.get(groups, F.lit(0)), "last": F.try_element_at(groups, F.lit(-1)),
        "longest": F.array_max(groups), "shortest": F.array_min(groups), "adds_up": F.char_length(digits).between(13, 19) & adds_up(digits),
        "bytes": F.forall(find(value, "[0-9]+"), lambda x: x.rlike(f"^{BYTE}$")), "plus": value.startswith("+"), "zero": digits.startswith("0"),
        "year": value.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])"), "book": digits.startswith("978"), "points": count(r"\."), "commas": count(","), "spaces": count(" "),
        "hyphens": count("-"), "slashes": count("/"), "brackets": count(r"[()\[\]{}]"), "letters": count(r"\p{L}"), "tail": F.char_length(tail), "sign": value.contains("@"),
        "joined": before.rlike(r"[\p{L}\p{N}_.,=\"'$€£#-]$"), "goes_on": after.rlike(r"^(?:[\p{L}\p{N}_\"'%€]|[.,/-][0-9])"),
    } | {f"hint_{kind}": before.rlike(rf"(?:^|[^\p{{L}}])(?:{'|'.join(words)})") for kind, words in HINTS.items()}
    return {name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in columns.items()}


def examples(contexts: DataFrame, per_format: int) -> DataFrame:
    """Made-up candidates (kind, value, before, after, label) of every format, set into ``contexts`` (before, after).

    A third has a fitting hint before it, or a hint at some other number if it is not personal data.
    """
    spark = contexts.sparkSession
    formats = spark.createDataFrame(FORMATS, "kind string, label boolean, format string")
    draws = formats.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(per_format))))

    def draw(salt, below: int) -> Column:
        return F.pmod(F.xxhash64("format", "label", "draw", F.lit(salt) if isinstance(salt, str) else salt), F.lit(below))

    marks = F.regexp_extract_all("format", F.lit("[#NW]"), F.lit(0))
    body = F.array_join(F.transform(F.sequence(F.lit(1), F.size(F.filter("marks", lambda m: m == "#"))), lambda i: draw(i, 10).cast("string")), "")
    shorter = F.expr("left(body, length(body) - 1)")
    adding_up = F.concat(shorter, F.element_at(F.filter(F.array(*(F.lit(str(i)) for i in range(10))), lambda d: adds_up(F.concat(shorter, d))), 1))
    rows = draws.withColumn("marks", marks).withColumn("body", body).withColumn("body", F.when((F.col("kind") == "card") & F.col("label"), adding_up).otherwise(F.col("body")))
    word = lambda i: F.translate(F.lower(F.hex(F.abs(F.xxhash64("format", "draw", i)) % (1 << 28))), "0123456789", "ghijklmnop")
    filled = F.transform("marks", lambda m, i: F.when(m == "#", F.substr("body", i + 1, F.lit(1))).when(m == "N", draw(i, 256).cast("string")).otherwise(word(i)))
    value = F.array_join(F.transform(F.split("format", "[#NW]"), lambda part, i: F.concat(part, F.coalesce(F.get("filled", i), F.lit("")))), "")
    hints = F.create_map(*(x for kind, words in HINTS.items() for x in (F.lit(kind), F.array(*map(F.lit, words)))))
    hint = F.element_at(hints, F.when(F.col("label"), F.col("kind")).otherwise(F.lit("other")))
    hint = F.when(draw("hinted", 3) == 0, F.concat(F.element_at(hint, (draw("hint", 1000) % F.size(hint) + 1).cast("int")), F.lit(": "))).otherwise(F.lit(""))
    places = contexts.withColumn("nth", F.row_number().over(Window.orderBy("before", "after")) - 1)
    n = max(1, contexts.count())
    return rows.withColumn("filled", filled).select("kind", "label", value.alias("value"), hint.alias("hint"), draw("place", n).alias("nth")).join(
        F.broadcast(places), "nth", "left").select(
        "kind", "value", F.concat(F.coalesce("before", F.lit("")), F.lit(" "), "hint").alias("before"), F.coalesce("after", F.lit("")).alias("after"), "label")


@dataclass
class Judge:
    """Boosted trees, and the least probability at which each kind counts as personal data."""

    trees: GBTClassificationModel
    least: dict[str, float]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add ``probability`` to rows (kind, value, before, after)."""
        names = list(features())
        rows = VectorAssembler(inputCols=names, outputCol="features").transform(candidates.withColumns(features()))
        return self.trees.transform(rows).withColumn("probability", vector_to_array("probability")[1]).drop(*names, "features", "rawPrediction", "prediction")

    def accepts(self) -> Column:
        # A probability cannot reach 2.
        return F.col("probability") >= F.coalesce(*(F.when(F.col("kind") == kind, F.lit(least)) for kind, least in self.least.items()), F.lit(2.0))


def fit(found: DataFrame, sample_rows: int = 4000, per_format: int = 60, precision: float = 0.98) -> Judge:
    """Learn from strict matches of ``found`` (see ``spans``), at most ``sample_rows`` drawn by hash, and from made-up formats.

    A strict match that fails its check is an example of what is no personal
    data. A fifth of the examples is kept from the trees; on it, each kind gets
    the lowest threshold at and above which at least ``precision`` of the
    examples are personal data. A kind that reaches it nowhere gets none.
    """
    drawn = found.where("strict").select("kind", "value", "before", "after").distinct().orderBy(F.xxhash64("value", "before"), "value", "before", "after", "kind").limit(sample_rows)
    drawn = materialize(drawn, "personal-sample")
    labelled = drawn.withColumn("label", valid(F.col("kind"), F.col("value")))
    # Shorter runs of digits are numbers of all kinds; they tell nothing about cards.
    labelled = labelled.where("kind <> 'card' or length(regexp_replace(value, '[^0-9]', '')) between 13 and 19")
    rows = labelled.unionByName(examples(drawn.select("before", "after").distinct(), per_format))
    rows = materialize(rows.withColumn("label", F.col("label").cast("double")).withColumn("held", F.pmod(F.xxhash64("value", "before"), F.lit(5)) == 0).coalesce(1), "personal-examples")
    names = list(features())
    training = materialize(rows.where("not held").withColumns(features()), "personal-features")
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=7).fit(VectorAssembler(inputCols=names, outputCol="features").transform(training.coalesce(2)))
    judge = Judge(trees, {})
    # Probabilities are rounded down to hundredths, so a kind has at most a hundred levels.
    level = F.floor(F.col("probability") * 100) / 100
    levels = judge.score(rows.where("held")).groupBy("kind", level.alias("level")).agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    above = Window.partitionBy("kind").orderBy(F.desc("level"))
    good = levels.withColumn("share", F.sum("right").over(above) / F.sum("all").over(above)).where((F.col("share") >= precision) & (F.col("level") >= 0.5))
    judge.least = {r["kind"]: r["least"] for r in good.groupBy("kind").agg(F.min("level").alias("least")).collect()}
    return judge


def personal_data(documents: DataFrame, judge: Judge | None = None) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id and ``spans``, a list of (kind, start, end, strict).

    Strict spans always stay. A proposal that the trees accept is added unless
    a strict span already covers part of it; added spans of different kinds may
    overlap. Spans are ordered by kind (``KINDS``) and start. A null text counts
    as empty; rows that repeat an id are documents of their own; other columns
    are not looked at. Without a ``judge``, one is learned from the documents.
    """
    found = materialize(spans(documents), "personal-spans")
    judge = judge or fit(found)
    sure = found.where("kind is null or strict").where(F.col("kind").isNull() | valid(F.col("kind"), F.col("value"))).select(
        "row", "doc_id", "kind", "start", "end", "strict")
    maybe = judge.score(found.where("not strict")).where(judge.accepts()).select("row", "doc_id", "kind", "start", "end", "strict")
    # Every document keeps a line, also one whose matches all failed.
    rows = sure.unionByName(maybe).unionByName(found.select("row", "doc_id").distinct().select(
        "row", "doc_id", *(F.lit(None).cast(t).alias(c) for c, t in (("kind", "string"), ("start", "long"), ("end", "long"), ("strict", "boolean")))))
    # Two growing frames, which take linear time; one that shrinks would not.
    before = F.max(F.when(F.col("strict"), F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    after = F.min(F.when(F.col("strict"), F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    covered = F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull() & (F.col("strict") | ~F.col("covered")), F.struct(place.alias("place"), "start", "end", "kind", "strict"))
    return rows.withColumn("covered", covered).groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans")).select(
        "doc_id", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"))).alias("spans"))


def joined(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of strict spans of each kind, their digest, and all spans."""
    found = personal_data(tables.read_table(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
