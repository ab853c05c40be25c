"""Find and mask secrets in texts, with built-in functions only.

Known forms (assignments, access keys, long hex strings) are matched by pattern.
Other candidates are strings of key characters whose Shannon entropy, over a
window that slides along them, passes the limit of their class of characters.
The class is that of each window, so a key behind a name is found like one alone.
Strings on the allow list, such as UUIDs, are not reported for their entropy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.text import whole

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")  # in the order in which spans of one start are listed

WINDOW = 20
PART = 256  # places of a long candidate, or matches in a text, that are handled together
KEY = "A-Za-z0-9+/_=-"
BOTH = r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]"  # a letter and a digit
# A candidate has a letter and a digit. It is tried only where a string of key characters begins.
CANDIDATE = rf"(?<![{KEY}])(?=[{KEY}]*[0-9])(?=[{KEY}]*[A-Za-z])[{KEY}]{{{WINDOW},}}"
# The least entropy, in bits a character, that counts as random: hex digits, one letter case, both.
LIMITS = ((r"^[0-9a-fA-F]+$", 3.0), (r"^([^a-z]+|[^A-Z]+)$", 3.5), (r"", 3.7))
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",)


def bind(x: Column, then) -> Column:
    """``then(x)``, with ``x`` worked out once."""
    return F.element_at(F.transform(F.array(x), then), 1)


def located(text: Column, pattern: str) -> Column:
    """``start, end, value`` of every match, in code points.

    The pieces between matches and the matches take turns, so their lengths add up
    to the places. Spans are gathered by ``PART`` before they are joined, so that a text with very
    many of them is not copied for each.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    empty = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    many = F.expr("cast(array() as array<array<struct<start:int,end:int,value:string>>>)")

    def step(s: Column, x: Column) -> Column:
        begin = s["at"] + F.char_length(x["gap"])
        end = begin + F.char_length(x["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(s["out"], F.array(span)).alias("out"))

    def part(s: Column, matches: Column, k: Column) -> Column:
        some = F.aggregate(F.slice(matches, k, PART), F.struct(s["at"].alias("at"), empty.alias("out")), step)
        return bind(some, lambda x: F.struct(x["at"].alias("at"), F.concat(s["out"], F.array(x["out"])).alias("out")))

    def spans(matches: Column) -> Column:
        parts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(PART))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), many.alias("out")), lambda s, k: part(s, matches, k), lambda s: F.flatten(s["out"]))

    return F.when(text.rlike(pattern), bind(F.filter(found, lambda x: x["value"].isNotNull()), spans)).otherwise(empty)


def limit_of(value: Column) -> Column:
    """The limit of the class of a string's characters."""
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(LIMITS):
        limit = F.when(value.rlike(pattern), F.lit(bits)).otherwise(limit)
    return limit


def random_part(value: Column) -> Column:
    """The first and last place in a candidate at which a window of high entropy begins; null if none does.

    Counts follow the window: one character enters and one leaves at each step, and
    the sum of ``count * log2(count)`` changes by their terms alone. A window with a letter
    and a digit has the limit of its own class, any other that of the whole candidate. A long
    candidate is read in parts that overlap by a window, so the work grows with its length alone.
    """
    term = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def in_part(part: Column, limit: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            before = F.substring(part, F.greatest(i - (WINDOW - 1), F.lit(1)), F.least(i, F.lit(WINDOW)))  # the window that ends before i
            return bind(before, lambda w: bind(F.when(i >= WINDOW, left(s["sum"], w)).otherwise(s["sum"]),
                                               lambda total: bind(entered(total, w, i), lambda total: mark(s, total, i))))

        def times(w: Column, c: Column) -> Column:
            return F.char_length(w) - F.char_length(F.replace(w, c, F.lit("")))

        def left(total: Column, w: Column) -> Column:
            return bind(times(w, F.left(w, F.lit(1))), lambda n: total + term(n - 1) - term(n))

        def entered(total: Column, w: Column, i: Column) -> Column:
            rest = F.when(i >= WINDOW, F.substring(w, 2, WINDOW)).otherwise(w)
            return bind(times(rest, F.substring(part, i + 1, F.lit(1))), lambda n: total + term(n + 1) - term(n))

        def mark(s: Column, total: Column, i: Column) -> Column:
            entropy = F.log2(F.lit(float(WINDOW))) - total / WINDOW
            window = F.substring(part, i - (WINDOW - 2), F.lit(WINDOW))
            own = (entropy >= min(bits for _, bits in LIMITS)) & window.rlike(BOTH) & (entropy >= limit_of(window))
            here = F.when((i >= WINDOW - 1) & (own | (entropy >= limit)), i - (WINDOW - 1))
            return F.struct(total.alias("sum"), F.coalesce(s["first"], here).alias("first"), F.coalesce(here, s["last"]).alias("last"))

        return F.aggregate(F.sequence(F.lit(0), F.char_length(part) - 1), start, step)

    parts = F.regexp_extract_all(value, F.lit(f"(?=(.{{1,{PART + WINDOW - 1}}})).{{1,{PART}}}"), F.lit(1))
    found = bind(limit_of(value), lambda limit: F.transform(parts, lambda part, k: bind(in_part(part, limit), lambda s: F.struct(
        (s["first"] + k * PART).alias("first"), (s["last"] + k * PART).alias("last")))))
    return bind(F.filter(found, lambda s: s["first"].isNotNull()), lambda hits: F.when(
        F.size(hits) > 0, F.struct(hits[0]["first"].alias("first"), F.element_at(hits, -1)["last"].alias("last"))))


def before_allowed(value: Column, allowed: Sequence[str]) -> Column:
    """A candidate without an allowed string that ends it behind a name or a path."""
    last = F.element_at(F.split(value, "[=/]"), -1)
    return F.when(last.rlike("|".join(allowed)), F.substring(value, F.lit(1), F.char_length(value) - F.char_length(last))).otherwise(value)


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """All spans of a text: ``start, end`` in code points, end exclusive, and ``kind``'s place in ``KINDS``."""
    of_kind = lambda spans, kind: F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["end"].alias("end")))
    assigned = F.filter(located(text, ASSIGN), lambda x: F.char_length(F.regexp_extract(x["value"], ASSIGN, 2)) >= 6)
    candidates = located(text, CANDIDATE)
    if allowed:
        candidates = F.filter(candidates, lambda x: ~x["value"].rlike("|".join(allowed)))
        candidates = F.transform(candidates, lambda x: F.struct(x["start"].alias("start"), before_allowed(x["value"], allowed).alias("value")))
    scored = F.transform(candidates, lambda x: F.struct(x["start"].alias("start"), random_part(x["value"]).alias("part")))
    entropy = F.transform(F.filter(scored, lambda x: x["part"].isNotNull()), lambda x: F.struct(
        (x["start"] + x["part"]["first"]).alias("start"), (x["start"] + x["part"]["last"] + WINDOW).alias("end")))
    return F.array_sort(F.concat(of_kind(assigned, "assign"), of_kind(located(text, ACCESS), "access"),
                                 of_kind(located(text, HEX), "hex"), of_kind(entropy, "entropy")))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def scan(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``doc_id, found`` with the spans of every document; none for null and empty texts."""
    return docs.select("doc_id", secret_spans(whole(), allowed).alias("found"))


def report(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Counts of each known form, a digest of these spans, and all spans, per document."""
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    known = F.filter("found", lambda x: x["kind"] < KINDS.index("entropy"))
    return scan(docs, allowed).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS), F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def mask(docs: DataFrame, allowed: Sequence[str] = ALLOWED, instead: str = "[secret]") -> DataFrame:
    """The documents with ``instead`` in place of each secret; spans that overlap are masked as one.

    Documents without secrets, null texts included, stay as they are. ``n_chars``
    follows the text where it is given.
    """
    text = F.col("text")

    def part(s: Column, few: Column) -> Column:
        """Masks some spans in the stretch of text that they cover, so that each cut is near its beginning."""
        upto = F.greatest(F.array_max(F.transform(few, lambda x: x["end"])), s["at"])

        def masked_stretch(stretch: Column) -> Column:
            def step(own: Column, x: Column) -> Column:
                begin = x["start"] - s["at"]
                more = F.concat(own["out"], F.substring(stretch, own["at"] + 1, begin - own["at"]), F.lit(instead))
                return F.struct(F.greatest(own["at"], x["end"] - s["at"]).alias("at"),
                                F.when(begin >= own["at"], more).otherwise(own["out"]).alias("out"))

            return F.aggregate(few, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda own: own["out"])

        new = bind(F.substring(text, s["at"] + 1, upto - s["at"]), masked_stretch)
        return F.struct(upto.alias("at"), F.concat(s["out"], F.array(new)).alias("out"))

    def masked(spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))
        rest = lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.char_length(text)))
        return F.aggregate(F.sequence(F.lit(1), F.size(spans), F.lit(PART)), start,
                           lambda s, k: bind(F.slice(spans, k, PART), lambda few: part(s, few)), rest)

    new = bind(secret_spans(whole(), allowed), lambda spans: F.when(F.size(spans) > 0, masked(spans)).otherwise(text))
    out = docs.withColumn("text", new)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return out
