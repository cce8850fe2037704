r"""Personal data: finding it, and sanitising what gives it away.

E-mail addresses, IP addresses, card numbers (13 to 19 digits that pass the
Luhn check) and international phone numbers are protected entities.  Words of
the texts that hold an entity can reveal it as well.  How strongly is estimated from the
whole corpus: with P(e) the share of different texts that hold an entity e, and
P(e|t) that among the texts with the term t, the term discloses

    log(P(e|t) / P(e)) / -log(P(e))

of the entity's information: 0 if they are independent, 1 if the term occurs
with that entity only.  Terms above a threshold are marked wherever they stand in
the texts that hold the entity, provided that several of the texts with both have little else in common, so that
altered copies of one text prove nothing while a repeated signature does.

``sanitise`` replaces entities by their kind and removes disclosing terms.
Positions are code points; null texts are empty.  All of it is column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvspark.llm.fingerprints import fingerprint, resemblance
from clvspark.llm.tables import small_side, text_or_empty, write_table

# A match can only begin where its run of characters does or where the last
# match ended; saying so spares long runs a search from each character.  The
# look ahead before that passes quickly over all other characters.
KINDS = {
    "email": r"(?=[A-Za-z0-9._%+-])(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
#: Words that can be terms; those within e-mail addresses are none.
WORD = r"\p{L}{3,}"
#: Texts unlike each other in which an entity and a term must meet.
SUPPORT = 5
#: Resemblance from which two texts count as copies of each other there.
ALIKE = 0.5
#: Share of an entity's information from which a term counts as disclosing.
DISCLOSURE = 0.8

_FOUND = """transform(array(regexp_extract_all({text}, {pattern}, 0)), m -> if(size(m) = 0,
  cast(array() as array<struct<start:int,end:int,value:string>>),
  transform(array(split({text}, {pattern}, -1)), g -> aggregate(sequence(0, size(m) - 1),
    named_struct('at', 0, 'found', cast(array() as array<struct<start:int,end:int,value:string>>)),
    (a, i) -> named_struct('at', a.at + length(g[i]) + length(m[i]), 'found', concat(a.found, array(named_struct(
      'start', a.at + length(g[i]), 'end', a.at + length(g[i]) + length(m[i]), 'value', m[i])))),
    a -> a.found))[0]))[0]"""


def found(text: str, pattern: str) -> Column:
    """All matches of ``pattern``, a SQL expression, in the column named ``text``,
    with their places: the lengths of what lies between the matches add up to them."""
    return F.expr(_FOUND.format(text=text, pattern=pattern))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))
    doubled = lambda x: 2 * x - F.when(x > 4, 9).otherwise(0)
    at = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0),
                        lambda s, i: s + F.when(i % 2 == 0, doubled(at(i))).otherwise(at(i)))
    return (F.length(digits) <= 19) & (total % 10 == 0)


_VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: ~F.exists(F.split(v, r"\."), lambda p: ~p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def entities(text: str) -> Column:
    """Protected entities in the column named ``text`` by kind, then place:
    array<struct<kind, start, end, value>>."""
    def of(kind: str) -> Column:
        places = found(text, f"r'{KINDS[kind]}'")
        if kind == "email":  # most texts have no such sign and need no search
            places = F.when(F.contains(F.col(text), F.lit("@")), places).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))
        return F.transform(F.filter(places, lambda m: _VALID[kind](m["value"])), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))

    return F.concat(*map(of, KINDS))


def _words(text: str) -> Column:
    """The different words of the column named ``text``, as they are written."""
    rest = F.when(F.contains(F.col(text), F.lit("@")), F.regexp_replace(text, KINDS["email"], " ")).otherwise(F.col(text))
    return F.array_distinct(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)))


def _terms(text: str) -> Column:
    return F.array_distinct(F.transform(_words(text), F.lower))


def _text_counts(docs: DataFrame) -> tuple[DataFrame, int]:
    """(term, documents), the number of different texts with each word, and the
    number of different texts.  Each of n equal texts counts as 1 / n."""
    copies = write_table(docs.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"), "copies")
    total = docs.count() - (copies.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    rows = docs.join(small_side(copies), "digest", "left").select(F.explode(_terms("text")).alias("term"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
    return rows.groupBy("term").agg(F.round(F.sum("part")).alias("documents")), total


def _unlike(prints: Column) -> Column:
    """Up to SUPPORT of the fingerprints, no two of which are alike."""
    kind = "array<array<bigint>>"
    new = lambda kept, p: (F.size(kept) < SUPPORT) & ~F.exists(kept, lambda k: resemblance(k, p) >= ALIKE)
    return F.aggregate(F.sort_array(prints), F.array().cast(kind), lambda kept, p: F.when(new(kept, p), F.concat(kept, F.array(p))).otherwise(kept).cast(kind))


def _in_unlike_texts(met: DataFrame) -> DataFrame:
    """The (value, term) of ``met`` (value, term, digest, print) that SUPPORT
    texts unlike each other hold; first sought in parts of the texts."""
    parts = met.groupBy("value", "term", F.pmod(F.xxhash64("digest"), F.lit(256)).alias("part")).agg(_unlike(F.collect_set("print")).alias("prints"))
    return parts.groupBy("value", "term").agg(_unlike(F.flatten(F.collect_list("prints"))).alias("prints")).filter(F.size("prints") >= SUPPORT).select("value", "term")


def disclosing_terms(docs: DataFrame, texts: DataFrame, around: DataFrame) -> DataFrame:
    """(value, term) of the terms that reveal an entity.  ``docs`` has digest and
    text; ``texts`` has digest, text and values, the entities in it that are in
    ``around`` (value, around: the number of different texts with it)."""
    pairs = texts.select("values", F.explode(_terms("text")).alias("term")).select(F.explode("values").alias("value"), "term")
    met = write_table(pairs.groupBy("value", "term").agg(F.count(F.lit(1)).alias("together")).filter(F.col("together") >= SUPPORT), "terms-with-entities")
    terms = write_table(met.select("term").distinct(), "terms")
    # counted before the join, which then meets a word once and not in every document
    documents, total = _text_counts(docs)
    p, given = F.col("around") / total, F.col("together") / F.col("documents")
    telling = met.join(documents.join(small_side(terms), "term"), "term").join(small_side(around), "value").filter(p < 1).filter(
        F.log(given / p) / -F.log(p) >= DISCLOSURE)
    telling = write_table(telling.groupBy("value").agg(F.collect_list("term").alias("terms")), "telling-terms")
    both = texts.select("digest", "text", F.explode("values").alias("value")).join(small_side(telling, 100_000), "value").select(
        "value", "digest", fingerprint(F.col("text")).alias("print"), F.array_intersect(_terms("text"), F.col("terms")).alias("terms"))
    return _in_unlike_texts(both.select("value", "digest", "print", F.explode("terms").alias("term")))


def _term_spans(docs: DataFrame) -> DataFrame | None:
    """(digest, spans) of the disclosing terms in the texts that have any, by
    place; ``docs`` has digest, text and entities."""
    held = write_table(docs.filter(F.size("entities") > 0).select("digest", F.explode("entities.value").alias("value")).distinct(), "entities")
    around = write_table(held.groupBy("value").agg(F.count(F.lit(1)).alias("around")).filter(F.col("around") >= SUPPORT), "repeated-entities")
    if around.isEmpty():
        return None
    by_text = write_table(held.join(small_side(around), "value").groupBy("digest").agg(F.collect_list("value").alias("values")), "entities-by-text")
    docs = docs.select("digest", "text")
    texts = write_table(docs.join(small_side(by_text, 100_000), "digest").dropDuplicates(["digest"]), "texts-with-entities")
    terms = write_table(disclosing_terms(docs, texts, around).groupBy("value").agg(F.collect_list("term").alias("terms")), "disclosing-terms")
    if terms.isEmpty():
        return None
    of_text = held.join(small_side(terms, 100_000), "value").groupBy("digest").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    written = F.filter(_words("text"), lambda w: F.array_contains(F.col("terms"), F.lower(w)))
    chosen = texts.join(of_text, "digest").select("digest", "text", written.alias("written")).filter(F.size("written") > 0)
    # addresses are matched too, so that no word inside one is taken
    pattern = F.concat(F.lit(f"(?:{KINDS['email']})|(?<!\\p{{L}})(?:"), F.array_join("written", "|"), F.lit(r")(?!\p{L})"))
    places = F.filter(found("text", "pattern"), lambda m: ~F.contains(m["value"], F.lit("@")))
    return write_table(chosen.withColumn("pattern", pattern).select("digest", F.transform(places, lambda m: F.struct(
        F.lit(TERM).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))).alias("spans")), "term-spans")


def _marked(docs: DataFrame, text_column: str) -> DataFrame:
    """docs with _spans, array<struct<kind, start, end>>: entities by kind and
    place, then disclosing terms by place."""
    docs = docs.withColumn("_text", text_or_empty(text_column))
    docs = docs.withColumn("_digest", F.sha2("_text", 256))
    terms = _term_spans(docs.select(F.col("_digest").alias("digest"), F.col("_text").alias("text")).withColumn("entities", entities("text")))
    bare = F.transform(entities("_text"), lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"), e["end"].alias("end")))
    if terms is None:
        return docs.withColumn("_spans", bare)
    terms = terms.withColumnsRenamed({"digest": "_digest", "spans": "_terms"})
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")
    return docs.join(small_side(terms, 100_000), "_digest", "left").withColumn("_spans", F.concat(bare, F.coalesce("_terms", none))).drop("_terms")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and spans of every row."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return _marked(docs, "text").select("doc_id", F.col("_spans").alias("spans"))


def sanitise(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with entities replaced by their kind in brackets and disclosing
    terms removed; texts without either, nulls included, stay as they are."""
    marked = _marked(docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), "text")
    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    rest = lambda a: F.concat(a["out"], F.substring(F.col("_text"), a["at"] + 1, F.length("_text")))
    label = lambda s: F.when(s["kind"] == TERM, "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    step = lambda a, s: F.when(s["start"] < a["at"], F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))).otherwise(F.struct(
        s["end"].alias("at"), F.concat(a["out"], F.substring(F.col("_text"), a["at"] + 1, s["start"] - a["at"]), label(s)).alias("out")))
    clean = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    marked = marked.select("row", F.when(F.size("_spans") > 0, clean).otherwise(F.col("text")).alias("clean"))
    return marked.select(*(F.col("clean").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))
