"""Transducers that deobfuscate text while tracking character offsets into the source."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

# Spelled-out digits (0-9) and symbols in English, German, French and Spanish.
DIGIT_WORDS = {
    "en": "zero one two three four five six seven eight nine".split(),
    "de": "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "fr": "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
}
AT_WORDS = ("at", "arobase", "arroba")
DOT_WORDS = ("dot", "punkt", "point", "punto")
PLUS_WORDS = ("plus", "más")
# Cyrillic and Greek letters mapped to their Latin homoglyphs.
HOMOGLYPHS = {
    "аеорсухіјѕԁһԛԝ": "aeopcyxijsdhqw",
    "АВЕКМНОРСТХІЈЅ": "ABEKMHOPCTXIJS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
}
# A bare "at" or "dot" is ordinary prose unless the address ends in one of these.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info biz io co eu uk de fr es nl ca au ch ru cn jp".split()
)

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_WORD_TO_DIGIT = {
    word: str(digit)
    for words in DIGIT_WORDS.values()
    for digit, word in enumerate(words)
}
_DIGIT = "|".join(_WORD_TO_DIGIT)
_ENGLISH_DIGIT = "|".join(DIGIT_WORDS["en"])
_AT, _DOT, _PLUS, _TOP_LEVEL = map(
    "|".join, (AT_WORDS, DOT_WORDS, PLUS_WORDS, TOP_LEVEL_DOMAINS)
)
# Non-English digit words need a run of at least four, since "un" or "null" alone is ordinary prose.
_SPOKEN_DIGIT_SEQUENCE = rf"(?:(?:{_DIGIT})[ -](?:(?:{_DOT}) )?){{3,}}(?:{_DIGIT})"
_OPEN, _CLOSE = r" ?[\[({<] ?", r" ?[\])}>] ?"
# Any character except ASCII and the accented Latin-1 letters.
_UNUSUAL_CHARACTER = r"[^\x00-\x7f\xc0-\xff]"
# Evaluated by Arrow. Text with no digits or "@" can contain an identifier only if this matches.
OBFUSCATION_PREFILTER = (
    rf"{_UNUSUAL_CHARACTER}|&commat;|(?i:\b(?:{_ENGLISH_DIGIT}|{_SPOKEN_DIGIT_SEQUENCE}|arobase|arroba)\b"
    rf"|[ _-](?:{_DOT})[ _-]|{_OPEN}(?:{_AT}))"
)


class Edit(NamedTuple):
    """Maps the output span ``[start, end)`` to the input span ``[source, source_end)``."""

    start: int
    end: int
    source: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of ``pattern`` with ``output(match)``, leaving other text unchanged.

    Only regions that match ``within`` are searched.
    """

    pattern: re.Pattern
    output: Callable[[re.Match], str]
    within: re.Pattern = re.compile(".+", re.DOTALL)

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self._matches(text):
            replacement, (start, end) = self.output(match), match.span()
            parts += [text[cursor:start], replacement]
            if len(replacement) != end - start:
                edits.append(
                    Edit(start + shift, start + shift + len(replacement), start, end)
                )
            cursor = end
            shift = shift + len(replacement) - (end - start)
        return "".join([*parts, text[cursor:]]), edits

    def _matches(self, text: str) -> Iterator[re.Match]:
        for region in self.within.finditer(text):
            yield from self.pattern.finditer(text, *region.span())


@cache
def _build_homoglyph_table() -> dict[int, str]:
    """Map homoglyphs, non-ASCII digits, dashes, and full-width or styled characters to ASCII."""
    table = {
        ord(a): b for glyphs, latin in HOMOGLYPHS.items() for a, b in zip(glyphs, latin)
    }
    for code_point in range(0x80, 0x20000):
        char = chr(code_point)
        category = unicodedata.category(char)
        normalised = unicodedata.normalize("NFKC", char)
        if category == "Nd":
            table[code_point] = str(unicodedata.digit(char))
        elif category == "Pd":
            table[code_point] = "-"
        elif len(normalised) == 1 and normalised.isascii():
            table[code_point] = normalised
    return table


def _to_separator_symbol(match: re.Match) -> str:
    return "@" if match[1].lower() in (*AT_WORDS, "@") else "."


def _build_digit_transducer(word_regex: str) -> Transducer:
    """Build a transducer that converts digit words to digits and drops separators between them."""
    pattern = re.compile(rf"\b((?ai:{word_regex}))\b(?:[ -](?=(?ai:{word_regex})\b))?")
    return Transducer(pattern, lambda match: _WORD_TO_DIGIT[match[1].lower()])


_SPOKEN_DOT = f" (?:{_DOT}) "
_SPOKEN_DOMAIN = rf"[a-z0-9.-]++(?:{_SPOKEN_DOT}[a-z0-9.-]++){{0,4}}{_SPOKEN_DOT}"
_WRITTEN_DOMAIN = r"(?<! at )(?:[a-z0-9-]++\.){1,5}"
_SPOKEN_EMAIL = (
    rf"(?<![\w.%+-])[\w.%+-]++(?:{_SPOKEN_DOT}[\w.%+-]++){{0,4}}"
    rf"(?:(?: (?:{_AT}) | ?@ ?){_SPOKEN_DOMAIN}| (?:{_AT}|@) {_WRITTEN_DOMAIN})(?:{_TOP_LEVEL})\b"
)
_SPOKEN_IP = rf"(?<!\d)\d{{1,3}}(?:(?:{_SPOKEN_DOT}|\.)\d{{1,3}}){{3}}(?!\d)"
_JOINED_EMAIL = (
    rf"(?<![\w.%+-])[\w.%+-]{{1,64}}[_-](?:{_AT})[_-][\w.-]{{1,64}}"
    rf"[_-](?:{_DOT})[_-](?:{_TOP_LEVEL})\b"
)

TRANSDUCERS = (
    # Decode HTML entities and URL percent-encoding.
    Transducer(
        re.compile("&(?:#[0-9]{1,5}|#x[0-9a-fA-F]{1,4}|commat|period);|%40"),
        lambda match: html.unescape(unquote(match[0])),
    ),
    # Strip soft hyphens, zero-width characters and bidirectional control characters.
    Transducer(
        re.compile("[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]+"), lambda _: ""
    ),
    Transducer(
        re.compile(f"{_UNUSUAL_CHARACTER}+"),
        lambda match: match[0].translate(_build_homoglyph_table()),
    ),
    Transducer(
        re.compile(rf"\+ (?=(?:{_DIGIT})\b)", _IGNORE_CASE_FLAGS), lambda _: "+"
    ),
    _build_digit_transducer(_DIGIT)._replace(
        within=re.compile(rf"\b(?ai:{_SPOKEN_DIGIT_SEQUENCE})\b")
    ),
    _build_digit_transducer(_ENGLISH_DIGIT),
    Transducer(re.compile(rf"\b(?:{_PLUS}) (?=\d)", _IGNORE_CASE_FLAGS), lambda _: "+"),
    Transducer(
        re.compile(rf"{_OPEN}({_AT}|@|{_DOT}|\.){_CLOSE}", _IGNORE_CASE_FLAGS),
        _to_separator_symbol,
    ),
    Transducer(
        re.compile(rf" ?((?<= )(?:{_AT}|{_DOT})(?= )|@) ?", _IGNORE_CASE_FLAGS),
        _to_separator_symbol,
        within=re.compile(f"{_SPOKEN_EMAIL}|{_SPOKEN_IP}", _IGNORE_CASE_FLAGS),
    ),
    Transducer(
        re.compile(f"[_-]({_AT}|{_DOT})[_-]", _IGNORE_CASE_FLAGS),
        _to_separator_symbol,
        within=re.compile(_JOINED_EMAIL, _IGNORE_CASE_FLAGS),
    ),
)


class NormalisedText:
    """Text with all transducers applied, plus an offset mapping back to the source."""

    def __init__(self, source: str):
        self.text, self._edits = source, []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._edits.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``[start, end)`` of the normalised text to its span in the source."""
        for edits in reversed(self._edits):
            start = _source(edits, start)[0]
            end = _source(edits, end - 1)[1]
        return start, end


def _source(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the input span that produced the output character at ``position``."""
    if num_preceding := bisect_right(edits, position, key=lambda edit: edit.start):
        edit = edits[num_preceding - 1]
        if position < edit.end:
            return edit.source, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
