"""Personal data in texts, by weak supervision.

Well-formed e-mail addresses, IP addresses, payment card numbers and
international phone numbers always count. Less regular strings (numbers in
national formats, card-like numbers with a wrong check digit, spelled-out
addresses) are candidates on which labellers vote: strict patterns, gazetteers
(card issuers, area codes, mail hosts) and cue words in the text before them.

Votes are summed per pattern of votes, of which there are at most
``2 ** LABELLERS`` for each kind, however many documents there are.
Expectation-maximisation estimates from these sums how reliable each labeller
is, and its posteriors train the classifier that decides on the candidates: a
naive Bayes model of votes and length for each kind.

Null and empty texts hold nothing. All work on texts is done by built-in functions.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldvein.llm import spans
from goldvein.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_VALID = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
#: A whole run of 12 to 19 digits with single blanks or hyphens between them.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Candidates beyond the well-formed ones, by kind.
WEAK = {
    0: r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}\x20?[(\[{]at[)\]}]\x20?[a-z0-9-]{1,63}(?:\x20?(?:\.|[(\[{]dot[)\]}])\x20?[a-z0-9-]{1,63}){1,4}",
    2: CARD,
    3: r"(?<![0-9+().-])(?<![0-9]\x20)(?:\([0-9]{2,5}\)|[0-9]{2,5})[\x20./-][0-9]{3,4}[\x20.-][0-9]{3,5}(?![\x20.-]?[0-9])",
}
#: Cue words before a candidate, by kind.
CUES = {
    0: r"(?i)\b(e-?mail|mail|contact|write|reach|address|correo|courriel)\b",
    2: r"(?i)\b(card|visa|mastercard|amex|credit|debit|payment|karte|carte|tarjeta)\b",
    3: r"(?i)\b(phone|tel|telephone|call|fax|mobile|cell|whatsapp|telefon|téléphone|teléfono|handy)\b",
}
#: Strict forms, by kind.
STRICT = {
    0: r"(?i)[(\[{]at[)\]}].*[(\[{]dot[)\]}]\x20?[a-z]{2,6}$",
    2: r"^[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
    3: r"^(\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[\x20.-][0-9]{4}$",
}
#: Gazetteers: common mail hosts and endings, first digits of card issuers, trunk and toll-free codes.
KNOWN = {
    0: r"(?i)(gmail|yahoo|hotmail|outlook|proton|icloud|gmx|\x20?(com|org|net|edu|de|fr|es)$)",
    2: r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
    3: r"^\(?(0[1-9]|800|888|877|866|555|2[0-9]{2}|[3-9][0-9]{2})",
}
LABELLERS = 3


def digits(value: Column) -> Column:
    """The digits of a string."""
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the last digit of a string of digits is its right check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(number), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def well_formed(text: Column) -> Column:
    """Spans of well-formed personal data in a non-null text, in order."""
    return spans.in_order(
        spans.find(text, EMAIL, 0),
        F.filter(spans.find(text, IP, 1), lambda s: s["value"].rlike(IP_VALID)),
        F.filter(spans.find(text, CARD, 2), lambda s: spans.let(digits(s["value"]), passes_luhn)),
        F.filter(spans.find(text, PHONE, 3), lambda s: F.length(digits(s["value"])).between(9, 15)),
    )


def votes(span: Column) -> Column:
    """Votes of the labellers on a candidate as bits (cue word 1, strict form 2, gazetteer 4), plus 8 if it is long."""

    def vote(patterns: dict[int, str], value: Column) -> Column:
        said = F.lit(False)
        for kind, pattern in patterns.items():
            said = said | ((span["kind"] == kind) & value.rlike(pattern))
        return said.cast("int")

    long = (F.length(span["value"]) > 14).cast("int")
    return vote(CUES, span["before"]) + 2 * vote(STRICT, span["value"]) + 4 * vote(KNOWN, span["value"]) + 8 * long


def reliabilities(
    counts: dict[int, int], prior: float = 0.3, rounds: int = 200
) -> tuple[float, list[tuple[float, float]], dict[int, float]]:
    """Share of true candidates, each labeller's rate of votes on true and on false ones, and the
    posterior of each pattern, by expectation-maximisation with weak priors."""
    rates = [(0.7, 0.2)] * LABELLERS
    posterior: dict[int, float] = {}
    for _ in range(rounds):
        before = dict(posterior)
        for pattern in counts:
            odds = log(prior / (1 - prior))
            for bit, (true, false) in enumerate(rates):
                said = pattern >> bit & 1
                odds += log(true / false) if said else log((1 - true) / (1 - false))
            posterior[pattern] = 1 / (1 + exp(-odds))
        mass = sum(n * posterior[p] for p, n in counts.items())
        total = sum(counts.values())
        prior = (mass + 3) / (total + 10)
        rates = []
        for bit in range(LABELLERS):
            true = sum(n * posterior[p] for p, n in counts.items() if p >> bit & 1)
            false = sum(n * (1 - posterior[p]) for p, n in counts.items() if p >> bit & 1)
            rates.append(((true + 7) / (mass + 10), (false + 2) / (total - mass + 10)))
        if before and max(abs(before[p] - posterior[p]) for p in counts) < 1e-6:
            break
    return prior, rates, posterior


def accepted_patterns(counts: dict[tuple[int, int], int], least: float = 0.5) -> set[tuple[int, int]]:
    """The (kind, votes) whose candidates the trained classifier takes for personal data."""
    by_kind: dict[int, dict[int, int]] = defaultdict(dict)
    for (kind, pattern), n in counts.items():
        by_kind[kind][pattern] = n
    accepted = set()
    for kind, own in by_kind.items():
        posterior = reliabilities(own)[2]
        true = sum(n * posterior[p] for p, n in own.items())
        false = sum(own.values()) - true
        for pattern in own:
            odds = log((true + 1) / (false + 1))
            for bit in range(LABELLERS + 1):
                same = [p for p in own if (p ^ pattern) >> bit & 1 == 0]
                on_true = sum(own[p] * posterior[p] for p in same)
                on_false = sum(own[p] * (1 - posterior[p]) for p in same)
                odds += log((on_true + 1) / (true + 2)) - log((on_false + 1) / (false + 2))
            if 1 / (1 + exp(-odds)) >= least:
                accepted.add((kind, pattern))
    return accepted


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and two lists of spans for each document: ``known`` (well-formed) and ``all`` (accepted candidates too)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("id"),
        well_formed(text).alias("known"),
        F.concat(*[spans.find(text, pattern, kind) for kind, pattern in WEAK.items()]).alias("weak"),
    )
    judged = cut_lineage(found.select(
        "id", "known",
        F.transform(spans.outside(F.col("weak"), F.col("known")), lambda s: F.struct(s.alias("span"), votes(s).alias("votes"))).alias("weak"),
    ))
    patterns = judged.select(F.explode("weak").alias("w")).groupBy("w.span.kind", "w.votes").count()
    accepted = accepted_patterns({(r["kind"], r["votes"]): r["count"] for r in patterns.collect()})
    taken = lambda w: (w["span"]["kind"] * 100 + w["votes"]).isin([k * 100 + v for k, v in accepted])
    more = F.transform(F.filter("weak", taken), lambda w: w["span"]) if accepted else F.slice(F.col("known"), 1, 0)
    return judged.select("id", "known", spans.in_order(F.col("known"), more).alias("all"))
