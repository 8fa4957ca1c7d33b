"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is searched as is, and again after a chain of normalizers has reversed common obfuscation:
escape sequences, homoglyphs, spelled-out "at" and "dot", and digits written as English, German,
French or Spanish words. Each normalizer records the source offsets of its edits, so a match is
reported at its position in the original text.
"""

from __future__ import annotations

import html
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.batches import map_texts
from vitalgrid.llm.documents import unwrap_rows, wrap_rows

# Cyrillic and Greek letters and Unicode punctuation, mapped to their ASCII look-alikes.
HOMOGLYPHS = {
    "аеіјорсѕухԁһӏ": "aeijopcsyxdhl",
    "АВЕІЈКМНОРСЅТУХ": "ABEIJKMHOPCSTYX",
    "αεικνορτυχ": "aeikvoptux",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‒–−": "----",
    "。·": "..",
}

# Words for the digits 0 to 9, by language.
DIGIT_WORDS = {
    "en": "zero one two three four five six seven eight nine".split(),
    "de": "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "fr": "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
}
REPEAT_WORDS = {"double": 2, "triple": 3}
ARTICLES = ("un", "uno")

# Minimum number of spelled-out digits to treat as a phone number without a leading plus sign.
SPELLED_PHONE_DIGITS = 10

_TO_ASCII = str.maketrans("".join(HOMOGLYPHS), "".join(HOMOGLYPHS.values()))
_TO_DIGITS = str.maketrans("OoIl", "0011")
_WORD_TO_DIGIT = {
    word: str(digit)
    for words in DIGIT_WORDS.values()
    for digit, word in enumerate(words)
}
# The patterns are case-insensitive for ASCII only, so accented words are also listed in uppercase.
_DIGIT_SPELLINGS = [
    *_WORD_TO_DIGIT,
    *(word.upper() for word in _WORD_TO_DIGIT if not word.isascii()),
]
_DIGIT_WORD_PATTERN = f"(?:{'|'.join(_DIGIT_SPELLINGS)})"
_WHOLE_DIGIT_WORD = rf"\b(?<![À-ſ])(?<digit>{_DIGIT_WORD_PATTERN})\b(?![À-ſ])"
_REPEATED_DIGIT_PATTERN = rf"\b({'|'.join(REPEAT_WORDS)})[ -]({_DIGIT_WORD_PATTERN})\b"
_SEQUENTIAL_DIGITS = ("01234567890", "09876543210")
_SPANS_SCHEMA = (
    "array<struct<start: long, kind: string, end: long, disguised: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "kind": pa.utf8(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    start: int
    kind: str
    end: int
    disguised: bool = False


class PiiDetector(NamedTuple):
    """A PII regex and its validator. `cue` is a prefilter that every `pattern` match must satisfy."""

    cue: str
    pattern: regex.Pattern
    is_valid: Callable[[str], bool]


class Edit(NamedTuple):
    """The offsets of one replacement in a normalizer's output and in its input."""

    start: int
    end: int
    source_start: int
    source_end: int


class TextNormalizer(NamedTuple):
    """Rewrites matches of `pattern`. `cue` is a prefilter: texts that do not match it are unchanged."""

    cue: str
    pattern: regex.Pattern
    rewrite: Callable[[regex.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits = [Edit(0, 0, 0, 0)]

        def rewrite_and_record(match: regex.Match) -> str:
            replacement = self.rewrite(match)
            if replacement != match[0]:
                start = edits[-1].end + match.start() - edits[-1].source_end
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(rewrite_and_record, text), edits


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card_number(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _normalize_character(match: regex.Match) -> str:
    """Fold a character to ASCII, or drop it if invisible. Accents are not obfuscation and are kept."""
    if unicodedata.category(match[0]) == "Cf":
        return ""
    if match[0].isdecimal():
        return str(int(match[0]))
    folded = unicodedata.normalize("NFKC", match[0]).translate(_TO_ASCII)
    return folded if folded.isascii() else match[0]


def _normalize_digits(match: regex.Match) -> str:
    """Convert a run of spelled-out digits to numerals.

    A single digit word, even if repeated, is left as prose unless it is part of a longer number.
    An article after a number is also left, since it starts the next phrase. A long standalone run
    gets a phone number's leading plus sign, unless it is sequential or a valid card number.
    """
    words = match.captures("digit")
    before = match.string[max(match.start() - 2, 0) : match.start()]
    after = match.string[match.end() : match.end() + 2]
    is_embedded = regex.search(r"(\+|\w\.|[0-9][ -]?)\Z", before) or regex.match(
        r"\.\w", after
    )
    is_article = match[0].lower() in ARTICLES and not regex.match(
        r"\.\w|[ -][0-9]", after
    )
    digits = "".join(_WORD_TO_DIGIT[word.lower()] for word in words)
    if (len(set(digits)) == 1 and not is_embedded) or (
        is_article and before.endswith(" ")
    ):
        return match[0]
    if is_embedded or len(digits) < SPELLED_PHONE_DIGITS or _is_card_number(digits):
        return digits
    return (
        digits
        if any(digits in sequence for sequence in _SEQUENTIAL_DIGITS)
        else f"+{digits}"
    )


def _build_delimited_pattern(words: str, symbol: str) -> str:
    """Build a regex for `symbol` or `words` in brackets, or for `words` between underscores."""
    return rf" {{0,3}}[\[({{<] ?(?:{words}|{symbol}) ?[\])}}>] {{0,3}}|_(?:{words})_"


_AT_PATTERN = (
    _build_delimited_pattern("at|arobase|arroba", "@")
    + "| (?:@|arobase|arroba) |(?-i: AT )"
)
# A bare "point" is excluded because it would turn "look at this point here" into an email address.
_DOT_PATTERN = (
    _build_delimited_pattern("dot|punkt|point|punto", r"\.") + "| (?:dot|punkt|punto) "
)

# (*SKIP) is only an optimization: it avoids retrying inside a run that has just failed to match.
PII_DETECTORS = {
    "email": PiiDetector(
        "@",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda found: True,
    ),
    "ip": PiiDetector(
        r"[0-9]\.[0-9]",
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    "card": PiiDetector(
        "[0-9]", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number
    ),
    "phone": PiiDetector(
        r"\+[0-9]", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number
    ),
}

_NON_LATIN_CHAR_PATTERN = r"[^\x00-\x7F\xC0-\xFF]"
_ESCAPE_PATTERN = "&#?[0-9A-Za-z]{2,8};|%(?:40|2[BbEe])"
NORMALIZERS = (
    TextNormalizer(
        _ESCAPE_PATTERN,
        regex.compile(_ESCAPE_PATTERN),
        lambda match: html.unescape(unquote(match[0])),
    ),
    TextNormalizer(
        _NON_LATIN_CHAR_PATTERN,
        regex.compile(_NON_LATIN_CHAR_PATTERN),
        _normalize_character,
    ),
    # A bare "at" is a common word, so replace it only before a domain that is also obfuscated.
    TextNormalizer(
        rf"(?i){_AT_PATTERN}|{_DOT_PATTERN}",
        regex.compile(rf"(?ai){_AT_PATTERN}| at (?=[a-z0-9.-]++(?:{_DOT_PATTERN}))"),
        lambda match: "@",
    ),
    TextNormalizer(
        f"(?i){_DOT_PATTERN}", regex.compile(f"(?ai){_DOT_PATTERN}"), lambda match: "."
    ),
    # Convert look-alike letters to digits only within a digit group or between two groups.
    TextNormalizer(
        r"[0-9]\.?[OoIl]|[OoIl][0-9]",
        regex.compile(
            r"\b(?:(?=[OoIl]*+[0-9])[0-9OoIl]++\b|(?<=[0-9]\.)[OoIl]++(?=\.[0-9OoIl]))"
        ),
        lambda match: match[0].translate(_TO_DIGITS),
    ),
    TextNormalizer(
        f"(?i){_REPEATED_DIGIT_PATTERN}",
        regex.compile(f"(?ai){_REPEATED_DIGIT_PATTERN}"),
        lambda match: " ".join([match[2]] * REPEAT_WORDS[match[1].lower()]),
    ),
    TextNormalizer(
        rf"(?i)\b(?:plus|más) (?:[0-9]|{_DIGIT_WORD_PATTERN}\b)",
        regex.compile(rf"(?ai)\b(?:plus|más) (?=[0-9]|{_DIGIT_WORD_PATTERN}\b)"),
        lambda match: "+",
    ),
    TextNormalizer(
        rf"(?i)(?:[+.]|[0-9][ -]){_DIGIT_WORD_PATTERN}\b|\b{_DIGIT_WORD_PATTERN}(?:\.\S|,?[ -]{_DIGIT_WORD_PATTERN}\b)",
        regex.compile(f"(?ai){_WHOLE_DIGIT_WORD}(?:,?[ -]{_WHOLE_DIGIT_WORD})*+"),
        _normalize_digits,
    ),
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the detected PII `spans` to `docs`, and a `redacted` text with tags in their place.

    Each span has a kind, a start and an exclusive end in code points of the original text, and a
    `disguised` flag that is set if it was found only after normalization. Spans are sorted by
    start, then in `PII_DETECTORS` order. They may overlap, in which case they share one tag.

    Rows are processed independently, so null ids and duplicate rows are safe. A null text has no
    spans and is redacted to an empty string. Runtime is linear in the text length. Other columns
    pass through unless an output column has the same name. Empty input gives an empty result.
    """
    spans_df = wrap_rows(docs).withColumn(
        "spans", map_texts(_detect_spans, F.col("text"), _SPANS_SCHEMA)
    )
    redacted = F.arrow_udf(_redact, "string")("text", "spans")
    return unwrap_rows(spans_df, spans=F.col("spans"), redacted=redacted)


def _detect_spans(texts: pa.Array) -> pa.Array:
    """Return the PII spans of each text. A vectorized Arrow prefilter keeps most out of Python loops."""

    def prefilter_texts(pattern: str) -> Iterator[tuple[int, str]]:
        indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        return zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True)

    spans_by_text = [set() for _ in range(len(texts))]
    for kind, detector in PII_DETECTORS.items():
        for index, text in prefilter_texts(detector.cue):
            spans_by_text[index].update(_find_matches(text, kind))
    for index, text in prefilter_texts(
        "|".join(f"(?:{normalizer.cue})" for normalizer in NORMALIZERS)
    ):
        obfuscated_spans = set(_find_obfuscated_matches(text)) - spans_by_text[index]
        spans_by_text[index].update(
            span._replace(disguised=True) for span in obfuscated_spans
        )
    kind_rank = {kind: index for index, kind in enumerate(PII_DETECTORS)}
    sorted_spans = [
        sorted(spans, key=lambda s: (s.start, kind_rank[s.kind], s.end))
        for spans in spans_by_text
    ]
    return pa.array(sorted_spans, _SPANS_ARROW_TYPE)


def _find_matches(text: str, kind: str) -> Iterator[Span]:
    detector = PII_DETECTORS[kind]
    for match in detector.pattern.finditer(text):
        if detector.is_valid(match[0]):
            yield Span(match.start(), kind, match.end())


def _find_obfuscated_matches(text: str) -> Iterator[Span]:
    edit_history = []
    for normalizer in NORMALIZERS:
        text, edits = normalizer.apply(text)
        edit_history.append(edits)
    for kind in PII_DETECTORS:
        for start, _, end, _ in _find_matches(text, kind):
            for edits in reversed(edit_history):
                start = _get_source_range(edits, start)[0]
                end = _get_source_range(edits, end - 1)[1]
            yield Span(start, kind, end)


def _get_source_range(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the range of input characters that produced the output character at `position`."""
    edit = edits[bisect_right(edits, position, key=attrgetter("start")) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str, found: list[dict]) -> str:
        parts, cursor = [], 0
        for span in found:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    rows = zip(texts, spans, strict=True)
    return pa.array(
        (redact_text(text.as_py(), text_spans.as_py()) for text, text_spans in rows),
        texts.type,
    )
