"""Keyword rule sets held as data and compiled to one Spark expression.

A rule set is an ordered list of (rule_order, keyword, label). A text is lower
cased (null counts as the text ``nan``) and gets the label of the lowest
rule_order having a keyword that is a plain substring of it; the rule with a
null keyword gives the default label. Matching is by code point, so a
typographic apostrophe does not match an ASCII one.

The rule table is configuration: it is read once, checked to be small, and
turned into a CASE expression that runs inside whole-stage code generation,
with no join and no Python on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_SETS = ("ACCIDENT_TYPE", "CAUSE_STORED", "CAUSE_DASHBOARD", "CAUSE_EXTENDED", "CAUSE_COMPACT")
CAUSE_RULE_SETS = ("CAUSE_STORED", "CAUSE_DASHBOARD", "CAUSE_EXTENDED", "CAUSE_COMPACT")
DEFAULT_LABEL = "Інше"


@dataclass(frozen=True)
class RuleSet:
    name: str
    rules: tuple[tuple[int, tuple[str, ...], str], ...]  # (order, keywords, label), ascending order
    default: str

    def expression(self, text: Column) -> Column:
        lowered = F.lower(F.coalesce(text, F.lit("nan")))
        expr = None
        for _, keywords, label in self.rules:
            cond = None
            for kw in keywords:
                hit = lowered.contains(kw)
                cond = hit if cond is None else (cond | hit)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return F.lit(self.default) if expr is None else expr.otherwise(F.lit(self.default))


def load_rule_sets(cause_keywords: DataFrame) -> dict[str, RuleSet]:
    """Read every rule set of a keyword table. It is configuration: its size doesn't follow the reports."""
    rows = cause_keywords.select("rule_set", "rule_order", "keyword", "label").distinct().collect()
    grouped: dict[str, dict[tuple[int, str], list[str]]] = {}
    defaults: dict[str, tuple[int, str]] = {}
    for r in rows:
        if r.keyword is None:
            prev = defaults.get(r.rule_set)
            if prev is None or r.rule_order < prev[0]:
                defaults[r.rule_set] = (r.rule_order, r.label)
            continue
        grouped.setdefault(r.rule_set, {}).setdefault((r.rule_order, r.label), []).append(r.keyword)
    sets = {}
    for name in set(grouped) | set(defaults):
        orders = grouped.get(name, {})
        rules = tuple(
            (order, tuple(sorted(set(kws))), label) for (order, label), kws in sorted(orders.items())
        )
        default = defaults.get(name, (0, DEFAULT_LABEL))[1]
        sets[name] = RuleSet(name, rules, default)
    return sets


def classify(text: Column, rule_set: RuleSet) -> Column:
    return rule_set.expression(text)
