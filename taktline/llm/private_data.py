"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict rules find the clear cases. Looser patterns then propose further spans in
what the rules left, and boosted trees over their format and surroundings accept
those that look like what the rules confirm. All work on texts is done by column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Look-behinds and possessive repeats keep long runs of one character linear;
# they match what the plain patterns would.
_RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PROPOSALS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++ ?(?:@|[\[(]at[\])]) ?[\p{L}\p{N}-]++(?: ?(?:\.|[\[(]dot[\])]) ?[\p{L}\p{N}-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ .-])[0-9]{6}\2[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
}
# What every text holds in which one of a kind's patterns can match.
_HINTS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}|[0-9]{4}", "phone": r"\+[0-9]|[0-9]{3}"}

_OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
# No text character; one that stands in a text all the same reads as another such.
_MARK, _OTHER_MARK = "\uffff", "\ufffe"
_NEAR = 24
_BLOCK = 256
_SPAN = "array<struct<kind:string,start:int,end:int,found:string,before:string,after:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ends(parts: Column) -> Column:
    """Where each of the strings ends when they are laid end to end, in
    characters. Sums run in blocks, so many parts cost little more than few."""
    def running(values: Column, first: Column) -> Column:
        return F.aggregate(values, F.array(first), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x),
                           lambda sums: F.slice(sums, 2, F.size(sums)))

    def joined(lengths: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(lengths), F.lit(_BLOCK)), lambda i: F.slice(lengths, i, _BLOCK))
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda a, x: a + x))
        return _let(running(totals, F.lit(0)), lambda after: F.flatten(F.transform(
            blocks, lambda b, i: running(b, F.coalesce(F.get(after, i - 1), F.lit(0))))))

    return _let(F.transform(parts, F.char_length), joined)


def _parts(text: Column, pattern: str) -> Column:
    """The text cut around the matches of a pattern, which take every second place."""
    return F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK, -1)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Spans that match the pattern, with what is near them."""
    def spans(parts: Column) -> Column:
        return _let(_ends(parts), lambda ends: F.filter(F.transform(parts, lambda part, i: F.struct(
            F.lit(kind).alias("kind"), F.get(ends, i - 1).alias("start"), F.get(ends, i).alias("end"),
            F.when(i % 2 == 1, part).alias("found"), F.right(F.get(parts, i - 1), F.lit(_NEAR)).alias("before"),
            F.left(F.get(parts, i + 1), F.lit(1)).alias("after"))), lambda s: s["found"].isNotNull()))

    found = F.when(text.rlike(_HINTS[kind]), _let(_parts(text, pattern), lambda parts: F.when(F.size(parts) > 1, spans(parts))))
    return F.coalesce(found, F.array().cast(_SPAN))


def _digits(found: Column) -> Column:
    return F.translate(found, "+ ().-", "")


def _is_card(found: Column) -> Column:
    digits = _digits(found)
    return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_phone(found: Column) -> Column:
    return F.char_length(_digits(found)).between(9, 15)


_CHECKS = {"email": lambda found: F.lit(True), "ip": lambda found: found.rlike(_OCTETS), "card": _is_card, "phone": _is_phone}


def _confirmed(text: Column, kind: str) -> Column:
    return F.filter(_matches(text, kind, _RULES[kind]), lambda s: _CHECKS[kind](s["found"]))


def _without(text: Column, kind: str) -> Column:
    """The text with line breaks in place of a kind's confirmed spans."""
    check = _CHECKS[kind]
    return F.array_join(F.transform(_parts(text, _RULES[kind]), lambda part, i: F.when(
        (i % 2 == 1) & check(part), F.repeat(F.lit("\n"), F.char_length(part))).otherwise(part)), "")


# Format and surroundings of a span as yes-or-no questions.
_FEATURES: tuple[Callable[[Column], Column], ...] = (
    *(lambda s, kind=kind: s["kind"] == kind for kind in KINDS),
    lambda s: _is_card(s["found"]),
    lambda s: _is_phone(s["found"]),
    lambda s: s["found"].rlike(_OCTETS),
    lambda s: s["found"].startswith("+"),
    lambda s: s["found"].contains("@"),
    lambda s: s["found"].rlike("[ ()]"),
    lambda s: s["before"].rlike(r"[\p{L}\p{N}.+_/-]$"),
    lambda s: s["after"].rlike(r"[\p{L}\p{N}_/-]"),
    lambda s: s["before"].rlike(r"(?i)mail|phone|tel|call|fax|mobile|card|visa|host|server|address"),
)


def _look(span: Column) -> Column:
    """The answers to all questions as the bits of one number."""
    bits = [F.when(ask(span), 1 << i).otherwise(0) for i, ask in enumerate(_FEATURES)]
    return sum(bits[1:], bits[0])


class Tree(NamedTuple):
    """A question, and one more for either answer, with what they add to a score."""

    ask: int
    then: tuple[int, float, float]
    otherwise: tuple[int, float, float]

    def score(self, look: Column) -> Column:
        def leaf(ask: int, yes: float, no: float) -> Column:
            return F.when(look.bitwiseAND(1 << ask) != 0, yes).otherwise(no)
        return F.when(look.bitwiseAND(1 << self.ask) != 0, leaf(*self.then)).otherwise(leaf(*self.otherwise))


class Judge(NamedTuple):
    """Boosted trees and the score from which each kind's spans are accepted."""

    trees: list[Tree]
    thresholds: dict[str, float]

    def accepts(self, span: Column) -> Column:
        least = F.lit(float("inf"))
        for kind, threshold in self.thresholds.items():
            least = F.when(span["kind"] == kind, threshold).otherwise(least)
        return _let(_look(span), lambda look: sum((t.score(look) for t in self.trees), F.lit(0.0))) >= least


def _boost(looks: np.ndarray, yes: np.ndarray, no: np.ndarray, rounds: int, rate: float) -> tuple[list[Tree], np.ndarray]:
    """Trees of two questions fitted to weighted looks by gradient boosting."""
    bits = (looks[:, None] >> np.arange(len(_FEATURES)) & 1).astype(bool)
    score, trees = np.zeros(len(looks)), []

    def best(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[float, int, float, float]:
        found = []
        for ask in range(len(_FEATURES)):
            sides = [rows & bits[:, ask], rows & ~bits[:, ask]]
            sums = [(slope[s].sum(), bend[s].sum() + 1.0) for s in sides]
            found.append((sum(g * g / h for g, h in sums), ask, *(float(rate * g / h) for g, h in sums)))
        return max(found)

    for _ in range(rounds):
        share = 1 / (1 + np.exp(-score))
        slope, bend = yes - (yes + no) * share, (yes + no) * share * (1 - share)
        splits = [(best(bits[:, ask], slope, bend), best(~bits[:, ask], slope, bend), ask) for ask in range(len(_FEATURES))]
        then, otherwise, ask = max(splits, key=lambda s: s[0][0] + s[1][0])
        trees.append(Tree(ask, then[1:], otherwise[1:]))
        sides = [np.where(bits[:, a], y, n) for a, y, n in (then[1:], otherwise[1:])]
        score += np.where(bits[:, ask], *sides)
    return trees, score


def _spans(docs: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns, base (confirmed spans of each kind) and proposed spans."""
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _MARK, _OTHER_MARK)
    rows = docs.select(*kept, text.alias("text"))
    rows = rows.select(*kept, "text", *(_confirmed(F.col("text"), kind).alias(kind) for kind in KINDS))
    for kind in KINDS:
        rows = rows.withColumn("text", F.when(F.size(kind) > 0, _without(F.col("text"), kind)).otherwise(F.col("text")))
    return rows.select(*kept, *KINDS, *(_matches(F.col("text"), kind, _PROPOSALS[kind]).alias(f"more_{kind}") for kind in KINDS))


def learn_judge(docs: DataFrame, rounds: int = 30, rate: float = 0.3, share: float = 0.5) -> Judge:
    """Learn from all of ``docs`` (text) how spans look that the rules confirm,
    beside proposed ones that they don't.

    A kind's threshold is the lowest score down to which at least ``share`` of
    the spans with each look are confirmed. Spans are counted by their look, of
    which there are at most two to the number of questions, so the driver gets
    a small table however many documents there are.
    """
    def looks_of(prefix: str, sure: int) -> Column:
        return F.transform(F.concat(*(f"{prefix}{kind}" for kind in KINDS)),
                           lambda s: F.struct(_look(s).alias("look"), F.lit(sure).alias("sure")))

    spans = F.concat(looks_of("", 1), looks_of("more_", 0))
    counts = (_spans(docs).select(F.inline(spans)).groupBy("look")
              .agg(F.sum("sure").alias("yes"), F.sum(1 - F.col("sure")).alias("no")).orderBy("look").collect())
    if not counts:
        return Judge([], {})
    looks, yes, no = (np.array(c, np.int64) for c in zip(*counts, strict=True))
    trees, score = _boost(looks, yes, no, rounds, rate)
    thresholds = {}
    for bit, kind in enumerate(KINDS):
        for i in sorted(np.flatnonzero(looks >> bit & 1), key=lambda i: (-score[i], -yes[i])):
            if yes[i] < share * (yes[i] + no[i]):
                break
            # Sums of the same leaves may differ in their last digits.
            thresholds[kind] = float(score[i]) - 1e-9
    return Judge(trees, thresholds)


def find_private_data(docs: DataFrame, judge: Judge) -> DataFrame:
    """Spans of personal data in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, base (the spans that the rules confirm) and spans (those and
    the ones that ``judge`` accepts), as arrays of kind, start and end in
    characters, ordered by kind and start. Accepted spans lie outside the
    confirmed ones. Null and empty texts have none, repeated rows are searched
    each for itself, an empty table gives no rows, and further columns are ignored.
    """
    found = _spans(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id")

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    more = {kind: F.filter(F.col(f"more_{kind}"), judge.accepts) for kind in KINDS}
    return found.select("doc_id", places(F.concat(*KINDS)).alias("base"),
                        F.concat(*(F.array_sort(places(F.concat(F.col(kind), more[kind]))) for kind in KINDS)).alias("spans"))


def number_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
