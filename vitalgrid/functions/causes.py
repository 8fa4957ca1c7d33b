"""ICD-10 code lists and expressions that match them against a record's cause fields."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalgrid.functions.columns import any_of
from vitalgrid.functions.fields import FIELDS

CAUSE_FIELDS = ("underlying", "contributing")

# Code lists that jobs look up by name.
OVERDOSE = "overdose"
OPIOID = "opioid"
BENZO = "benzo"
UNSPECIFIED = "unspecified"
PENDING = "pending"
INTENT_PREFIX = "intent_"

# An ICD-10 code as written in a record, without the dot.
CODE_PATTERN = "[A-Z][0-9]{2,3}"


def contains_any(text: Column, codes: Iterable[str]) -> Column:
    """Return true if `text` contains any of the codes as a case-sensitive literal substring."""
    prefix_groups = groupby(sorted(set(codes)), key=lambda code: code[0])
    return any_of(
        [_contains_by_prefix(text, list(group)) for _, group in prefix_groups]
    )


def _contains_by_prefix(text: Column, codes: list[str]) -> Column:
    """Match the common prefix first, as trying each code at every offset is much slower."""
    prefix = commonprefix(codes)
    if prefix in codes:
        return text.contains(prefix)
    suffixes = "|".join(re.escape(code.removeprefix(prefix)) for code in codes)
    regex_match = text.rlike(f"{re.escape(prefix)}(?:{suffixes})")
    return regex_match if len(prefix) == 1 else text.contains(prefix) & regex_match


@dataclass(frozen=True)
class CodeList:
    """A named set of codes, each matched against one of the two cause fields."""

    name: str
    underlying: tuple[str, ...] = ()
    contributing: tuple[str, ...] = ()

    @classmethod
    def union(cls, name: str, code_lists: Sequence["CodeList"]) -> "CodeList":
        """Return a code list that matches whenever any of `code_lists` matches."""
        underlying = tuple(code for cl in code_lists for code in cl.underlying)
        return cls(
            name,
            underlying,
            tuple(code for cl in code_lists for code in cl.contributing),
        )

    @property
    def codes(self) -> list[str]:
        return sorted({*self.underlying, *self.contributing})

    def match_underlying(self, underlying: Column) -> Column:
        return contains_any(underlying, self.underlying)

    def match_contributing(self, contributing: Column) -> Column:
        return contains_any(contributing, self.contributing)

    def matches(self) -> Column:
        """Return true if a decoded record matches this list."""
        return self._match_either(*map(F.col, CAUSE_FIELDS))

    def matches_line(self, line: Column) -> Column:
        """Return true if a raw line matches this list, decoding only the cause fields."""
        return self._match_either(*(FIELDS[name].cut(line) for name in CAUSE_FIELDS))

    def _match_either(self, underlying: Column, contributing: Column) -> Column:
        return self.match_underlying(underlying) | self.match_contributing(contributing)


class Codebook:
    """A study's code lists, keyed by name. An unknown name gives a list that matches nothing."""

    def __init__(self, code_lists: Iterable[CodeList]):
        self._lists = dict(sorted({cl.name: cl for cl in code_lists}.items()))

    @classmethod
    def from_entries(cls, entries: Iterable[tuple[str, str, str | None]]) -> "Codebook":
        """Build from (list name, cause field, code), ignoring empty codes and unknown fields."""
        codes = defaultdict(set)
        for name, field, code in entries:
            if code and field in CAUSE_FIELDS:
                codes[name, field].add(code)
        return cls(
            CodeList(
                name, *(tuple(sorted(codes[name, field])) for field in CAUSE_FIELDS)
            )
            for name in {name for name, _ in codes}
        )

    def entries(self) -> list[tuple[str, str, str]]:
        """Return (list name, cause field, code) tuples, the inverse of `from_entries`."""
        list_fields = ((cl, field) for cl in self for field in CAUSE_FIELDS)
        return [
            (cl.name, field, code)
            for cl, field in list_fields
            for code in getattr(cl, field)
        ]

    def __iter__(self):
        return iter(self._lists.values())

    def __getitem__(self, name: str) -> CodeList:
        return self._lists.get(name, CodeList(name))

    def require(self, *names: str) -> None:
        """Raise ValueError if a list is empty or missing, to avoid publishing false zero counts."""
        for name in names:
            if not self[name].codes:
                raise ValueError(f"the code list '{name}' is empty or missing")

    @property
    def drug_classes(self) -> list[CodeList]:
        """The code lists with at least one contributing-cause code, sorted by name."""
        return [cl for cl in self if cl.contributing]

    @property
    def named_drugs(self) -> CodeList:
        """The union of all drug classes, excluding poisoning by an unspecified drug."""
        specific_classes = [cl for cl in self.drug_classes if cl.name != UNSPECIFIED]
        return CodeList.union("named drugs", specific_classes)

    @property
    def intents(self) -> list[CodeList]:
        return [cl for cl in self if cl.name.startswith(INTENT_PREFIX)]

    def is_overdose(self, drug: str | None = None) -> Column:
        """Return true if a decoded record is an overdose, involving `drug` if one is given."""
        overdose = self[OVERDOSE].matches()
        return overdose if drug is None else overdose & self[drug].matches()


def matching_list_names(code_lists: Sequence[CodeList]) -> Column:
    """Return the names of the code lists that a decoded record matches, in input order."""
    names = F.array(*(F.when(cl.matches(), cl.name) for cl in code_lists))
    return F.array_compact(names.cast("array<string>"))


def involved_codes(code_list: CodeList) -> Column:
    """Return the codes in `code_list` that appear in a decoded record's contributing causes."""
    return matching_list_names(
        [CodeList(code, contributing=(code,)) for code in code_list.codes]
    )


def extract_cause_codes(contributing: Column) -> Column:
    """Extract all codes from the contributing-cause field, preserving order and duplicates."""
    return F.regexp_extract_all(F.rtrim(contributing), F.lit(CODE_PATTERN), 0)


def mentions(contributing: Column) -> Column:
    """Return a record's distinct contributing-cause codes as a sorted array."""
    return F.sort_array(F.array_distinct(extract_cause_codes(contributing)))


def cause_profile(contributing: Column) -> Column:
    """Join a record's mentions into a string key shared by deaths with the same set of causes."""
    return F.array_join(mentions(contributing), " ")
