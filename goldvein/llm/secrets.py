"""Secrets in texts: known formats, and random-looking strings found by their entropy.

Known formats are password or key assignments, cloud access keys and long hex
strings. Further candidates are unbroken strings that mix letters and digits, or
upper and lower case. A window slides over each; the Shannon entropy of its characters is kept up to
date from the counts of the character that leaves and the one that enters. The
string counts as a secret when its most random window passes the limit for its
character class (hex digits, letters of one case, letters of both), unless the
allow-list knows it.

Null and empty texts hold no secret. All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldvein.llm import spans
from goldvein.llm.spans import let

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"
#: Unbroken strings with a letter and a digit, or with letters of both cases.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
    r"|(?=[A-Z+/_=-]*+[a-z])(?=[a-z+/_=-]*+[A-Z]))[A-Za-z0-9+/_=-]{20,}+"
)
WINDOW = 20
#: Bits per character from which a window looks random: hex digits, one case with digits, both cases.
#: Windows of random characters reach 3.36, 3.84 and 4.03 bits on average, with standard deviations
#: of 0.18, 0.17 and 0.15; each limit lies three of these below its average.
HEX_BITS, ONE_CASE_BITS, LETTER_BITS = 2.8, 3.3, 3.6
#: Letters whose case fits no words: neighbouring capitals, and a capital with a single small letter.
MIXED_UP = r"(?<![A-Za-z])(?=[A-Za-z]*[A-Z]{2})[A-Za-z]*[A-Z][a-z](?![a-z])"
#: Harmless strings: UUIDs, times, and words or numbers joined by separators.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-][0-9-]+Z?$",
    rf"^(?!.*{MIXED_UP})=*([A-Za-z]+|[0-9]+)([+/_=-]+([A-Za-z]+|[0-9]+))*[+/_=-]*$",
)


def known_secrets(text: Column) -> Column:
    """Spans of the known formats in a non-null text, in order."""
    assigned = F.filter(
        spans.find(text, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6
    )
    return spans.in_order(assigned, spans.find(text, ACCESS, 1), spans.find(text, HEX, 2))


def peak_entropy(value: Column) -> Column:
    """Highest entropy, in bits per character, of any ``WINDOW`` neighbouring characters."""
    term = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def slide(letters: Column) -> Column:
        def times(letter: Column, start: Column, length: Column) -> Column:
            return F.size(F.filter(F.slice(letters, start, length), lambda c: c == letter))

        def step(state: Column, i: Column) -> Column:
            leaving = F.when(
                i > WINDOW,
                let(times(letters[i - WINDOW - 1], i - WINDOW, F.lit(WINDOW)), lambda n: term(n) - term(n - 1)),
            ).otherwise(F.lit(0.0))
            start = F.greatest(i - WINDOW + 1, F.lit(1))
            entering = let(times(letters[i - 1], start, i - start), lambda n: term(n + 1) - term(n))
            return let(
                state["terms"] - leaving + entering,
                lambda terms: F.struct(
                    terms.alias("terms"),
                    F.when(i >= WINDOW, F.greatest(state["peak"], F.log2(F.lit(float(WINDOW))) - terms / WINDOW))
                    .otherwise(state["peak"]).alias("peak"),
                ),
            )

        first = F.struct(F.lit(0.0).alias("terms"), F.lit(0.0).alias("peak"))
        return F.aggregate(F.sequence(F.lit(1), F.size(letters)), first, step)["peak"]

    return let(F.split(value, "(?!^)(?!$)"), slide)


def random_strings(text: Column) -> Column:
    """Spans of the strings whose entropy gives them away."""

    def is_secret(s: Column) -> Column:
        one_case = s["value"].rlike("^([^A-Z]+|[^a-z]+)$")
        limit = F.when(s["value"].rlike("^[0-9a-fA-F]+$"), HEX_BITS).when(one_case, ONE_CASE_BITS).otherwise(LETTER_BITS)
        allowed = F.lit(False)
        for pattern in ALLOWED:
            allowed = allowed | s["value"].rlike(pattern)
        return F.when(allowed, False).otherwise(peak_entropy(s["value"]) >= limit)

    return F.filter(spans.find(text, CANDIDATE, 3), is_secret)


def secrets(text: Column) -> Column:
    """Struct of two lists of spans, ``known`` for the known formats and ``all`` with the random strings too."""
    text = F.coalesce(text, F.lit(""))
    return let(
        known_secrets(text),
        lambda known: F.struct(
            known.alias("known"), spans.in_order(known, spans.outside(random_strings(text), known)).alias("all")
        ),
    )
