"""Find secrets with regular expressions behind a trigram inverted index.

A rule's pattern is reduced to a Boolean query: the trigrams that any match
must hold.  Each text's postings among those trigrams are matched with the
queries, and only texts that satisfy a rule's query are verified with its
pattern.  A rule without mandatory trigrams is verified on all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, functions as F

from tonnage.llm.tables import texts_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts if ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
#: Secrets with a format of their own: private keys, signed web tokens and keys of common providers.
FORMATS = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]+-----END", 0, 40),
    Rule("web_token", "(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\\.eyJ[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+", 0, 40),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", 0, 24),
    Rule("payment", "sk_live_[A-Za-z0-9]+", 0, 24),
    Rule("maps", "AIza[A-Za-z0-9_-]+", 0, 39),
)


def literals(pattern: str) -> set[str] | None:
    """Literals of which every match of the pattern holds at least one, lower case; None if there are none of use."""
    found, run = [], {""}
    for node in [*re._parser.parse(pattern), None]:
        options = _strings([node]) if node else None
        if options is None:
            found.append(run)
            run = {""}
        else:
            run = {a + b for a, b in product(run, options)}
    return max((run for run in found if min(map(len, run)) >= 3), key=lambda run: min(map(len, run)), default=None)


def _strings(nodes) -> set[str] | None:
    """All strings that a part of a pattern matches, lower case; None if it isn't made of literals."""
    out = {""}
    for op, value in nodes:
        parts: list[set[str] | None]
        match str(op):
            case "LITERAL":
                parts = [{chr(value).lower()}]
            case "SUBPATTERN":
                parts = [_strings(value[3])]
            case "BRANCH":
                parts = [_strings(branch) for branch in value[1]]
            case "MAX_REPEAT" if tuple(value[:2]) == (0, 1):
                parts = [{""}, _strings(value[2])]
            case _:
                parts = [None]
        if None in parts:
            return None
        out = {a + b for a, b in product(out, set().union(*parts))}
    return out


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams that must all occur, in lower case; none if the pattern has no mandatory ones."""
    return [sorted({word[i:i + 3] for i in range(len(word) - 2)}) for word in sorted(literals(pattern) or ())]


def held_trigrams(text: Column, trigrams: list[str]) -> Column:
    """Which of the trigrams a text holds in any case: its postings, by text."""
    wanted = F.array(*map(F.lit, trigrams))
    return F.transform(F.array(F.lower(text)), lambda low: F.filter(wanted, lambda t: F.contains(low, t)))[0]


def satisfied(held: Column, query: list[list[str]]) -> Column:
    """Whether the trigrams that a text holds fit one of the alternatives."""
    return reduce(Column.__or__, [F.size(F.array_except(F.array(*map(F.lit, part)), held)) == 0 for part in query])


def spans(text: Column, rule: Rule) -> Column:
    """Spans (``start``, ``kind``, ``end``) of a rule's leftmost matches that do not overlap, in code points."""
    # Each match starts where the last one ended and takes the text before the secret along, so lengths add up to positions.
    whole = f"\\G([\\s\\S]*?)({rule.pattern})"
    steps = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(whole), F.lit(0)).alias("all"),
        F.regexp_extract_all(text, F.lit(whole), F.lit(2)).alias("match"),
        F.regexp_extract_all(text, F.lit(whole), F.lit(2 + rule.group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:string,end:int>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part["all"])
        span = F.struct((end - F.length(part["match"])).alias("start"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        found = F.when(F.length(part["value"]) >= rule.shortest, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.aggregate(steps, start, step, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES + FORMATS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets in every whole text.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    (``start``, ``kind``, ``end``) in code points, ends exclusive, ordered by
    start and then by the order of the rules.  A null text is empty; an empty
    text has an empty array.  Ids may repeat or be null.  Other columns are ignored.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for part in query for t in part})
    texts = texts_of(docs, id_column, text_column).withColumn("held", held_trigrams(F.col("text"), trigrams))
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    found = []
    for rule in rules:
        fits = satisfied(F.col("held"), queries[rule.kind]) if queries[rule.kind] else F.col("text").rlike(rule.pattern)
        found.append(F.when(fits, spans(F.col("text"), rule)).otherwise(none))
    rank = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)])
    ranked = F.transform(F.concat(*found), lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))
    return texts.select("doc_id", F.transform(F.array_sort(ranked), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("spans"))
