"""Secrets in texts: known formats, and strings too random to be words.

The randomness of a candidate string is the Shannon entropy of a window that
slides over it. Moving the window by one character changes two of its counts,
so the entropy follows from the last one by two small corrections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsforge.llm.spans import match_spans, overlaps

#: Known formats in their order among spans that start together.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
KEY_ID = "AKIA[A-Z0-9]{16,}+"
HEX = "[0-9a-f]{24,}+"
KINDS = ["assign", "access", "hex", "random"]

CANDIDATE = "[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: What makes a candidate random: its character class, the entropy in bits of a window, and the share of signs that are
#: rare in words. Some 95 % of random windows of a class reach its entropy; long words do too, but have few rare signs.
CLASSES = [("[0-9]+", 2.6, 0), ("[0-9a-fA-F]+", 3.0, 0), ("[a-z]+|[A-Z]+|[A-Z][a-z]+", 3.35, 1 / 7), ("[A-Za-z]+", 3.7, 1 / 7),
           ("[a-z0-9]+|[A-Z0-9]+", 3.5, 1 / 4), (".+", 3.75, 1 / 5), ("(?![a-z]+$|[A-Z]+$|[A-Z][a-z]+$).+", 3.9, 0)]
COMMON = "[^0-9jkqvwxyzJKQVWXYZ]"
#: Strings that look random but are harmless: documented sample keys, alphabets and placeholders.
ALLOWED = ["(?i)example", "(?i)abcdefgh", "0123456789", "(?i)x{8}", "(?i)placeholder"]


def _weight(count: Column) -> Column:
    """``n log2 n``, which summed over the counts of a window gives its entropy."""
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)).cast("double"))).otherwise(0.0)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest entropy of ``window`` consecutive characters; 0 for shorter strings."""
    signs = F.split(value, "")

    def step(signs: Column, state: Column, at: Column) -> Column:
        """Let the character at a position in, and the one a window before it out."""
        inside = F.slice(signs, F.greatest(at - window, F.lit(1)), F.least(at - 1, F.lit(window)))
        new, old = F.element_at(signs, at), F.element_at(inside, 1)
        count = F.size(F.filter(inside, lambda s: s == new))
        grown = state["total"] + _weight(count + 1) - _weight(count)
        full = at > window
        gone = F.size(F.filter(inside, lambda s: s == old)) + F.when(new == old, 1).otherwise(0)
        total = F.when(full, grown - _weight(gone) + _weight(gone - 1)).otherwise(grown)
        entropy = F.when(at >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    begin = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    scan = F.transform(F.array(signs), lambda held: F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(held), F.lit(1))), begin, lambda s, i: step(held, s, i), lambda s: s["best"]))
    return F.when(F.length(value) >= window, F.element_at(scan, 1)).otherwise(0.0)


def _random(value: Column, allowed: list[str]) -> Column:
    rare = F.length(F.regexp_replace(value, COMMON, "")) / F.length(value)
    needed = F.least(F.lit(99.0), *(F.when(value.rlike(f"^(?:{pattern})$") & (rare >= share), bits)
                                    for pattern, bits, share in CLASSES))
    harmless = value.rlike("|".join(allowed)) if allowed else F.lit(False)
    return F.when(harmless, False).otherwise(highest_entropy(value) >= needed)


def _kind(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                                                 s["start"].alias("start"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, allowed: list[str] = ALLOWED) -> DataFrame:
    """Spans of secrets in every text.

    ``docs`` needs ``doc_id`` and ``text``. Known formats are a name such as
    ``password`` or ``token`` with a value of six or more characters, key ids
    that begin with AKIA, and long lower-case hexadecimal strings. Other strings
    of 20 or more key characters count as ``random`` if a window of them has the
    entropy that their character class needs, they do not look like long words,
    no pattern of ``allowed`` is in them, and no known format overlaps. Returns ``(doc_id, known, spans)``: arrays
    of ``kind``, ``start`` and ``end`` in code points, by start and then kind.
    Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(match_spans(text, ASSIGNMENT), lambda s: F.length(
        F.regexp_extract(s["value"], r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?(.+)$""", 1)) >= 6)
    found = docs.select(
        "doc_id", F.concat(_kind("assign", assigned), _kind("access", match_spans(text, KEY_ID)),
                           _kind("hex", match_spans(text, HEX))).alias("known"),
        match_spans(text, CANDIDATE).alias("candidates"))
    free = F.filter("candidates", lambda s: ~overlaps(F.col("known"), s) & _random(s["value"], allowed))

    def ordered(spans: Column) -> Column:
        rows = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
        return F.transform(rows, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return found.select("doc_id", ordered(F.col("known")).alias("known"),
                        ordered(F.concat("known", _kind("random", free))).alias("spans"))
