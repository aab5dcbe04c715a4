"""Remove personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers (the
protected entities).  The corpus then tells which terms reveal an entity: a
term discloses it when the entity is present in a large share of all texts with
the term, although it is rare in the corpus.  Such terms are removed wherever
they stand in a text with the entity.  All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored

KINDS = ("email", "ip", "card", "phone", "term")
# A run of address characters is tried from its start only (or after a match), which finds the same matches.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TRIGGERS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
TERM = r"\p{L}{3,}+"
SPAN = "struct<kind:string,start:int,end:int,value:string>"

# Characters on either side of an entity, and words on either side of a term, that tell its contexts apart.
CONTEXT = 60
CONTEXT_WORDS = 5
# Different contexts in which a term must stand with the same entity.
MIN_CONTEXTS = 3
# Smallest chance of the entity given the term, and smallest information gained about it, in bits.
MIN_PROBABILITY = 0.5
MIN_BITS = 4.0


# Matches whose places are added up together; each step of a fold copies what it has gathered.
BLOCK = 128


def _matches(text: Column, kind: str, pattern: str, terms: Column | None = None) -> Column:
    """Spans of all matches, in code points; the text between matches gives their places.

    With ``terms``, only matches that are one of these in lower case count.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))

    def place(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["hit"].alias("value"))
        longer = F.array_append(seen["spans"], span)
        if terms is not None:
            longer = F.when(F.array_contains(terms, F.lower(piece["hit"])), longer).otherwise(seen["spans"])
        return F.when(piece["hit"].isNull(), seen).otherwise(F.struct(end.alias("at"), longer.alias("spans")))

    def shifted(seen: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + seen["at"]).alias("start"), (s["end"] + seen["at"]).alias("end"),
            s["value"].alias("value")))
        return F.struct((seen["at"] + block["at"]).alias("at"), F.array_append(seen["spans"], moved).alias("spans"))

    def blocks(named: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(named), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.aggregate(F.slice(named, at, BLOCK), none, place))

    none = F.expr(f"named_struct('at', 0, 'spans', cast(array() as array<{SPAN}>))")
    start = F.expr(f"named_struct('at', 0, 'spans', cast(array() as array<array<{SPAN}>>))")
    return F.aggregate(F.flatten(F.transform(F.array(pieces), blocks)), start, shifted, lambda seen: F.flatten(seen["spans"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, 1).cast("int")
        doubled = F.when(at % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        digits = _digits(value)
        return F.when(F.char_length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(_digits(value)).between(10, 15)
    return F.lit(True)


def entity_spans(text: Column) -> Column:
    """Spans (kind, start, end, value) of all protected entities of a text, kind by kind."""
    def of(kind: str) -> Column:
        valid = F.filter(_matches(text, kind, PATTERNS[kind]), lambda span: _is_valid(kind, span["value"]))
        return F.when(text.rlike(TRIGGERS[kind]), valid).otherwise(F.array().cast(f"array<{SPAN}>"))
    return F.concat(*map(of, PATTERNS))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM), F.lit(0))


def _terms_beside(mentions: DataFrame) -> DataFrame:
    """``entity, term, context`` for every whole term within CONTEXT characters of an entity."""
    # A term that touches the cut end of the context may be a part of a word.
    before = F.when(F.col("before_start") > 0, F.regexp_replace("before", r"^\p{L}+", "")).otherwise(F.col("before"))
    after = F.when(F.char_length("after") == CONTEXT, F.regexp_replace("after", r"\p{L}+$", "")).otherwise(F.col("after"))
    return (mentions.select("entity", "context", F.explode(F.concat(_words(before), _words(after))).alias("term"))
            .select("entity", F.lower("term").alias("term"), "context").distinct())


def _terms_of_texts(texts: DataFrame) -> DataFrame:
    """``text_key, term, around`` for every term of a text; ``around`` is a hash of the words about one of its places."""
    def placed(words: Column) -> Column:
        return F.transform(words, lambda word, at: F.struct(F.lower(word).alias("term"), F.xxhash64(
            F.slice(words, F.greatest(at - CONTEXT_WORDS, F.lit(0)) + 1, 2 * CONTEXT_WORDS + 1)).alias("around")))
    # The lambda holds the words, which are then not searched again for each of them.
    return (texts.select("text_key", F.explode(F.flatten(F.transform(F.array(_words(F.col("text"))), placed))).alias("t"))
            .groupBy("text_key", F.col("t.term").alias("term")).agg(F.min("t.around").alias("around")))


def disclosing_terms(docs: DataFrame, holders: DataFrame, mentions: DataFrame) -> DataFrame:
    """Pairs (``entity``, ``term``) where the term reveals the entity.

    ``holders`` are the texts with entities.  A term counts wherever it stands
    in a text with the entity.  Copies of a passage are one context and copies
    of a text one text, so repetition alone makes no term suspicious.
    ``mentions`` may leave out entities with fewer than MIN_CONTEXTS mentions.
    """
    spread = stored(docs.select("text_key", F.array_distinct(F.transform(F.array_distinct(_words(F.col("text"))), F.lower)).alias("terms"))
                    .dropDuplicates(["text_key"]).select(F.explode("terms").alias("term"))
                    .groupBy("term").agg(F.count("*").alias("texts")), "term-counts")
    beside = _terms_beside(mentions).groupBy("entity", "term").agg(F.count("*").alias("contexts")).withColumn("together", F.col("contexts"))
    held = mentions.groupBy("text_key", "entity", "entity_texts").agg(F.min("context").alias("context"))
    # The bounds on the corpus count rule out rare and common terms before they meet the entities.
    known = _terms_of_texts(holders.join(held.select("text_key").distinct(), "text_key", "left_semi")).join(
        spread.where(F.col("texts") >= MIN_CONTEXTS), "term")
    within = (known.join(held, "text_key").where(F.col("entity_texts") >= MIN_PROBABILITY * F.col("texts"))
              .groupBy("entity", "term").agg(F.count_distinct(F.xxhash64("context", "around")).alias("contexts"),
                                             F.count("*").alias("together")))
    corpus = docs.select(F.count("*")).first()[0]
    chance = F.least(F.lit(1.0), F.col("together") / F.col("texts"))
    gained = F.log2(chance / (F.col("entity_texts") / F.lit(max(corpus, 1))))
    return (beside.unionByName(within).where(F.col("contexts") >= MIN_CONTEXTS).join(spread, "term")
            .join(mentions.select("entity", "entity_texts").distinct(), "entity")
            .where((chance >= MIN_PROBABILITY) & (gained >= MIN_BITS)).select("entity", "term").distinct())


def find_disclosures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, text_key, spans`` of every document: its entities and the terms that reveal them.

    Spans are (kind, start, end) in code points, end exclusive, sorted by
    start and then in the order of KINDS.  NULL and empty texts have none.
    Rows that share an id are told apart by ``text_key``, a hash of the text.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = texts.select("doc_id", "text_key", "text", entity_spans(F.col("text")).alias("entities"))
    with_contexts = stored(found.select("doc_id", "text_key", F.when(F.size("entities") > 0, F.col("text")).alias("text"),
                                        F.transform("entities", lambda e: F.struct(
        e["kind"].alias("kind"), e["start"].alias("start"), e["end"].alias("end"),
        F.when(e["kind"] == "email", F.lower(e["value"])).otherwise(_digits(e["value"])).alias("entity"),
        F.greatest(e["start"] - CONTEXT, F.lit(0)).alias("before_start"),
        F.substring(F.col("text"), F.greatest(e["start"] - CONTEXT, F.lit(0)) + 1,
                    F.least(e["start"], F.lit(CONTEXT))).alias("before"),
        F.substring(F.col("text"), e["end"] + 1, F.lit(CONTEXT)).alias("after"))).alias("entities")), "entities")
    mentions = with_contexts.select("text_key", F.explode("entities").alias("e")).select(
        "text_key", "e.entity", "e.before_start", "e.before", "e.after", F.xxhash64("e.before", "e.after").alias("context"))
    # An entity with fewer mentions than a term needs contexts is revealed by none.
    often = (mentions.select("entity", "text_key", "context").distinct().groupBy("entity")
             .agg(F.count("*").alias("n"), F.count_distinct("text_key").alias("entity_texts"))
             .where(F.col("n") >= MIN_CONTEXTS).drop("n"))
    repeated = stored(mentions.join(often, "entity").distinct(), "repeated-entities")
    revealing = stored(repeated.select("text_key", "entity").distinct()
                       .join(disclosing_terms(texts, with_contexts.where("text is not null"), repeated), "entity")
                       .groupBy(F.col("text_key").alias("term_key")).agg(F.collect_set("term").alias("terms")), "revealing-terms")
    joined = with_contexts.join(revealing, F.col("text_key") == F.col("term_key"), "left")
    terms = F.when(F.col("terms").isNotNull(), _matches(F.col("text"), "term", TERM, F.col("terms")))
    def placed(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), (F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]) - 1).cast("int").alias("rank"),
            s["end"].alias("end")))
    ordered = F.array_sort(F.concat(placed(F.col("entities")), F.coalesce(
        placed(terms), F.array().cast("array<struct<start:int,rank:int,end:int>>"))))
    return joined.select("doc_id", "text_key", F.transform(ordered, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind"), s["start"].alias("start"),
        s["end"].alias("end"))).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names the gap."""
    def step(done: Column, span: Column) -> Column:
        rest = F.greatest(done["at"], span["end"])
        return F.when(span["start"] < done["at"], F.struct(rest.alias("at"), done["parts"].alias("parts"))).otherwise(
            F.struct(rest.alias("at"), F.array_append(done["parts"], F.concat(
                F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                F.lit("<"), span["kind"], F.lit(">"))).alias("parts")))
    none = F.expr("named_struct('at', 0, 'parts', cast(array() as array<string>))")
    return F.aggregate(spans, none, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))


def sanitise(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             length_column: str = "n_chars") -> DataFrame:
    """``docs`` with personal data and revealing terms replaced by their kind.

    ``length_column``, where there is one, follows the new text.  Other
    columns, NULL texts and repeated rows stay as they are.
    """
    found = (find_disclosures(docs, id_column, text_column).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
             .select(F.col("doc_id").alias("_span_doc"), F.col("text_key").alias("_span_key"), F.col("spans").alias("_spans")))
    same = docs[id_column].eqNullSafe(found["_span_doc"]) & (F.xxhash64(docs[text_column]) == found["_span_key"])
    clean = docs.join(found, same, "left").withColumn(text_column, F.when(
        F.col("_spans").isNull(), F.col(text_column)).otherwise(without_spans(F.col(text_column), F.col("_spans"))))
    if length_column in docs.columns:
        kind = docs.schema[length_column].dataType
        clean = clean.withColumn(length_column, F.when(F.col("_spans").isNull(), F.col(length_column))
                                 .otherwise(F.char_length(text_column)).cast(kind))
    return clean.select(*docs.columns)
