"""Personal data in texts: direct identifiers, and words that give them away.

Emails, IP addresses, payment cards and phone numbers are found by pattern.
A word that keeps appearing in one document with them reveals them even
where the identifier itself is absent. How much it reveals is estimated from
the whole corpus: the pointwise mutual information of word and identifier, as
a share of the identifier's own information content. Words above a threshold
are generalised to their first letter, and above a higher one removed.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import linked_components
from strata.session import workspace

#: Identifier kinds in order. Possessive loops and look-behinds keep matching
#: linear on very long runs; they match what the plain patterns would.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A character of a script that puts no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
_LETTERS = rf"(?:[A-Za-z0-9]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED[1:-1]}]]++)++"
WORD = rf"{_LETTERS}(?:['’-]{_LETTERS})*+"
SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str) -> Callable[[Column], Column]:
    """The check that a matched span of ``kind`` has to pass."""
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": lambda s: F.length(_digits(s["value"])).between(16, 19) & F.call_function("luhn_check", _digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(8, 15),
    }[kind]


def _of_kind(*kinds: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"].isin(*kinds)


def _matches(text: Column, pattern: str, sign: str | None = None) -> Column:
    """All matches of ``pattern``; texts without ``sign``, which every match has, are not searched."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    nothing = F.array().cast("array<string>")
    return F.coalesce(F.when(F.contains(text, F.lit(sign)), found).otherwise(nothing) if sign else found, nothing)


def _spans(text: Column, matches: Column, pattern: str, kind: str,
           keep: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Place the ``matches`` of ``pattern`` to ``keep`` in ``text``: the text between them gives their offsets."""
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, 1, F.size(matches)), matches,
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(keep(step["value"]), F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(steps, nothing, place, lambda done: done["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(nothing["spans"])


def with_identifiers(rows: DataFrame, text: str = "text", name: str = "ids") -> DataFrame:
    """Add ``name``, the spans of all identifiers in ``text``, by kind and then by position.

    Matches are leftmost and do not overlap within a kind; those that fail
    their kind's check (octet range, Luhn, digit count) are dropped. Offsets
    count code points; ends are exclusive. A NULL text has none.
    """
    # Matches get columns of their own, so that each pattern runs once per text.
    matches = {f"_{name}_{kind}": _matches(F.col(text), pattern, SIGNS.get(kind)) for kind, pattern in PATTERNS.items()}
    spans = [F.filter(_spans(F.col(text), F.col(f"_{name}_{kind}"), pattern, kind), _valid(kind))
             for kind, pattern in PATTERNS.items()]
    return rows.withColumns(matches).withColumn(name, F.concat(*spans)).drop(*matches)


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in the place of ``spans``, so that all else keeps its offset."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def mask(done: Column, span: Column) -> Column:
        start, end = F.greatest(done["at"], span["start"]), F.greatest(done["at"], span["end"])
        return F.struct(end.alias("at"), F.concat(done["parts"], F.array(
            F.substring(text, done["at"] + 1, start - done["at"]), F.repeat(F.lit(" "), end - start))).alias("parts"))

    masked = F.aggregate(order, nothing, mask,
                         lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _terms(text: Column) -> Column:
    """The different terms of ``text`` in lower case: its words, and pairs of characters where words are not spaced."""
    pairs = F.coalesce(F.regexp_extract_all(text, F.lit(f"(?=({UNSPACED}{{1,2}}))"), F.lit(1)), F.array().cast("array<string>"))
    words = _matches(F.lower(text), WORD)
    return F.array_distinct(F.when(F.rlike(text, F.lit(UNSPACED)), F.concat(words, pairs)).otherwise(words))


def _term_spans(text: Column, telling: Callable[[Column], Column]) -> Column:
    """Where the ``telling`` terms of ``text`` stand; see ``_terms``."""
    runs = _spans(text, _matches(text, f"{UNSPACED}+"), f"{UNSPACED}+", "word")
    pairs = F.flatten(F.transform(runs, lambda run: F.transform(
        F.sequence(F.lit(0), F.length(run["value"]) - 1), lambda i: F.struct(
            F.lit("word").alias("kind"), (run["start"] + i).alias("start"),
            F.least(run["start"] + i + 2, run["end"]).alias("end"), F.substring(run["value"], i + 1, F.lit(2)).alias("value")))))
    pairs = F.filter(pairs, lambda s: telling(s["value"]))
    words = _spans(text, _matches(text, WORD), WORD, "word", telling)
    return F.when(F.rlike(text, F.lit(UNSPACED)), F.array_sort(F.concat(words, pairs), lambda a, b: a["start"] - b["start"])).otherwise(words)


def _exploded(rows: DataFrame, items: Column, name: str, *keep: str) -> DataFrame:
    """One row per item. A plain explode would compute ``items`` twice, once to filter out empty arrays."""
    return rows.select(*keep, F.explode_outer(items).alias(name)).where(F.col(name).isNotNull())


def _written(df: DataFrame, job: str) -> DataFrame:
    """A copy of ``df`` in the shared folder: computed once, of known size, and safe from lost executors."""
    path = workspace(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _subjects(held: DataFrame, min_contexts: int) -> DataFrame:
    """What the documents in ``held`` disclose, as ``subject``, one row for each document and subject.

    Subjects are every identifier that enough documents have, all identifiers
    that occur together, directly or through others, and each kind.
    """
    ids = held.select("context", "row", F.explode("ids").alias("id"), F.xxhash64(F.col("ids")[0]["value"]).alias("head"))
    values = ids.select("context", "row", F.xxhash64("id.value").alias("subject"), "head").distinct()
    common = values.groupBy("subject").count().where(F.col("count") >= min_contexts)
    groups = linked_components(values.where("subject != head").select("subject", "head").distinct(), "subject", "head")
    together = (held.select("context", F.xxhash64(F.col("ids")[0]["value"]).alias("head"))
                .join(groups, F.col("head") == F.col("node"), "left")
                .select("context", F.xxhash64(F.lit("together"), F.coalesce("component", "head")).alias("subject")))
    kinds = held.select("context", F.explode(F.array_distinct(F.col("ids.kind"))).alias("kind"))
    return (values.join(common, "subject", "left_semi").select("context", "subject").unionByName(together)
            .unionByName(kinds.select("context", F.xxhash64(F.lit("kind"), "kind").alias("subject"))))


def revealing_words(docs: DataFrame, text: str = "text", min_contexts: int = 3, threshold: float = 0.85) -> DataFrame:
    """Terms that disclose an identifier, with the ``strength`` of their strongest disclosure.

    A term appears with an identifier when one document has both. Most
    identifiers are too rare to be judged alone, so those that occur together
    are also judged as one, and so is each kind. With ``p`` as shares of all
    documents, a term's strength is ``log(p(word, id) / (p(word) p(id))) /
    -log p(id)``: 1 when it never appears without the identifier, 0 when they
    are independent. Pairs seen in fewer than ``min_contexts`` different texts
    are no evidence, nor are those so weak that chance would bring one about
    among as many pairs.
    """
    total = float(docs.count())
    body = with_identifiers(docs.select(F.col(text).alias("text"), F.monotonically_increasing_id().alias("row")))
    # A column of its own, so that texts are masked once.
    body = body.select("row", "ids", _masked(F.col("text"), F.col("ids")).alias("rest"))
    body = body.select("row", "ids", _terms(F.col("rest")).alias("terms"))
    value = lambda s: F.when(s["kind"].isin("card", "phone"), _digits(s["value"])).otherwise(F.lower(s["value"]))
    holder = F.struct("row", "terms", F.transform("ids", lambda s: F.struct(s["kind"].alias("kind"), value(s).alias("value"))).alias("ids"))
    held = _written(_exploded(body, F.when(F.size("ids") > 0, F.array(holder)), "held").select(
        "held.*", F.xxhash64(F.array_sort("held.terms")).alias("context")), "identifiers")
    words = _written(_exploded(body, F.col("terms"), "word").groupBy("word").agg(F.count(F.lit(1)).alias("with_word"))
                     .where(F.col("with_word") >= min_contexts), "words")

    # Copies of a text have the same terms: they are counted, and looked into once.
    subjects = _written(_subjects(held, min_contexts).groupBy("subject", "context").agg(F.count(F.lit(1)).alias("copies")), "subjects")
    seen = subjects.groupBy("subject").agg(F.sum("copies").alias("with_id")).where(F.col("with_id").between(min_contexts, total - 1))
    chance = log(max(words.count() * seen.count(), 1))
    texts = held.groupBy("context").agg(F.first("terms").alias("terms"))
    pairs = (_exploded(subjects.join(texts, "context"), F.col("terms"), "word", "subject", "copies")
             .groupBy("subject", "word").agg(F.sum("copies").alias("together"), F.count(F.lit(1)).alias("contexts"))
             .where(F.col("contexts") >= min_contexts))
    share, expected = F.col("together") / F.col("with_word"), F.col("with_id") / total
    without = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - expected))).otherwise(0.0)
    surprise = F.col("with_word") * (share * F.log(share / expected) + without)
    return (words.join(_written(pairs.join(seen, "subject"), "surroundings"), "word")
            .where((share > expected) & (surprise > chance))
            .groupBy("word").agg(F.max(F.log(share / expected) / -F.log(expected)).alias("strength"))
            .where(F.col("strength") >= threshold))


def find_disclosures(docs: DataFrame, text: str = "text", key: str = "doc_id", remove_at: float = 0.97,
                     **evidence: float) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``text`` and the ``spans`` that disclose a person.

    ``spans`` holds the identifiers by kind, then the words found by
    ``revealing_words`` (which takes ``evidence``) as kind ``word``, or
    ``name`` when their strength is ``remove_at`` or more; each kind is in
    text order. Words inside an identifier are part of it.
    """
    words = _written(revealing_words(docs, text, **evidence), "revealing-words")
    holders = _written(
        _exploded(docs.select(F.col(key).alias("holder"), F.col(text).alias("text")), _terms(F.col("text")), "word", "holder")
        .join(words, "word")
        .groupBy("holder").agg(F.map_from_entries(F.collect_set(F.struct("word", "strength"))).alias("words")),
        "holders")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = with_identifiers(rows.join(holders, F.col("key").eqNullSafe(F.col("holder")), "left"))
    rows = rows.withColumn("rest", F.when(F.col("words").isNotNull(), _masked(F.col("text"), F.col("ids"))))
    telling = _term_spans(F.col("rest"), lambda value: F.map_contains_key("words", F.lower(value)))
    telling = F.transform(telling, lambda s: s.withField(
        "kind", F.when(F.element_at("words", F.lower(s["value"])) >= remove_at, F.lit("name")).otherwise(F.lit("word"))))
    rows = rows.withColumn("telling", F.when(F.col("words").isNotNull(), telling))
    names, others = (F.filter("telling", _of_kind(kind)) for kind in ("name", "word"))
    return rows.select("row", "text", F.when(F.col("words").isNull(), F.col("ids"))
                       .otherwise(F.concat("ids", names, others)).alias("spans"))


def sanitised_text(text: Column, spans: Column) -> Column:
    """``text`` with identifiers replaced by their kind, names removed and other telling words cut to an initial.

    Spans that overlap are replaced together, under the kind of the first.
    """
    order = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        label = (F.when(span["kind"] == "name", F.lit("")).when(span["kind"] == "word", F.concat(F.left(span["value"], F.lit(1)), F.lit(".")))
                 .otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] < done["at"], done["parts"])
                        .otherwise(F.concat(done["parts"], F.array(kept, label))).alias("parts"))

    done = F.aggregate(order, nothing, replace,
                       lambda d: F.concat(F.array_join(d["parts"], ""), F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def sanitise(docs: DataFrame, text: str = "text", key: str = "doc_id", **options: float) -> DataFrame:
    """``docs`` with personal data taken out of ``text``; all rows and columns stay, and NULL texts stay NULL."""
    found = find_disclosures(docs, text, key, **options)
    clean = F.when(F.col(f"row.`{text}`").isNotNull(), sanitised_text(F.col("text"), F.col("spans")))
    return found.select(*(clean.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers and disclosing words in every document, as counts and spans ``kind:start:end``.

    ``base_sha256`` is the digest of the identifiers' spans alone.
    """
    found = find_disclosures(spark.read.parquet(f"{root}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", _of_kind(*PATTERNS))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *(F.size(F.filter("spans", _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
