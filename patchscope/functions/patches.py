"""Decoding of printed patch lists, never evaluating them.

A patch-list cell holds the printed form of a Python list of dicts, for
example::

    [{'Title': 'x', 'State': 'Failed',
      'InstalledTime': datetime.datetime(2026, 10, 3, 22, 5, tzinfo=tzlocal())}]

It is not JSON: strings use single quotes, ``None``/``True``/``False`` and
``datetime.datetime(...)`` calls appear as values, and titles may hold
quotes, braces and escapes. Decoding runs inside the JVM in three steps:

1. Outside quoted text, replace ``None``, ``True``, ``False`` and datetime
   calls (with any ``tzinfo=...()`` argument) by ``null``, and JSON's own
   ``null``, ``true`` and ``false``, which are no Python values, by an invalid
   word; turn Python's ``\\xNN`` escapes into JSON ``\\u00NN``.
2. Parse ``{"v": [<cell>], "end": 1}`` with single quotes allowed. The parse
   fails when the cell has text after its list (``[...] * 2``); a cell with
   anything beside its list gives ``v`` a second value and is refused.
3. Read each top-level entry's ``State``; entries that are no dict give
   null, nested dicts are never looked into, and a repeated key keeps its
   last value.

Counting first parses the envelope as ``array<struct<State: string>>``,
which skips every other field without building values. Only a list that
also holds non-dict entries (strings, numbers, nested lists) fails that
typed parse and falls back to the ``array<variant>`` parse, whose entries
are read with ``try_variant_get`` (``spark.sql.variant.allowDuplicateKeys``
keeps the last of repeated keys).

Some printed lists are valid Python but not JSON even then: a comma after the
last entry, adjacent strings, ``None`` or a number as a key, ``.5`` or ``+1``.
Only a cell that looks like a list and fails to parse is rewritten for these and
parsed again.

A cell that does not decode counts as an empty list, and :func:`patch_ok`
flags it. :func:`patch_entries` also reads titles and installation times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchscope.functions.text import col_of, norm, strip

#: The three patch-list columns and the state each of them counts.
PATCH_LIST_STATES = {
    "InstalledPendingReboot": "installedpendingreboot",
    "FailedPatch": "failed",
    "MissingPatch": "missing",
}

_QUOTED = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+\""""
_CALL_ARGS = r"\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"
_PY_TOKEN = rf"datetime\.\w+{_CALL_ARGS}|\b(?:None|True|False)\b"
_JSON_TOKEN = r"\b(?:null|true|false)\b"
#: Consumes quoted text and plain characters up to the next token; a JSON one
#: is the second group.
PY_TOKEN_PATTERN = rf"\G((?:{_QUOTED}|(?!{_PY_TOKEN}|{_JSON_TOKEN})[^'\"])*+)(?:{_PY_TOKEN}|({_JSON_TOKEN}))"
#: A ``\xNN`` escape preceded by an even number of backslashes.
HEX_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"

#: A ``datetime.datetime(...)`` call with its leading numbers as second group.
_TIME_CALL = r"datetime\.datetime\("
TIME_PATTERN = (
    rf"\G((?:{_QUOTED}|(?!{_TIME_CALL})[^'\"])*+){_TIME_CALL}"
    r"(?:([0-9][0-9,\s]*+)(?=\)|[a-z]+\s*=))?+(?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"
)
#: The key under which such a call's numbers are kept.
PRINTED_TIME = "printed time"

_NUMBER = r"(?:[0-9][0-9_]*+(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
#: What JSON lacks, in the order in which it is rewritten: each pattern steps
#: over quoted text, which is its first group.
_REWRITTEN = [
    # A comma after the last entry.
    (rf"\G((?:{_QUOTED}|(?!,\s*[\]}}])[^'\"])*+)(?<=[^\[{{(,\s]\s{{0,99}}),(?=\s*[\]}}])", "$1"),
    # Numbers, which are never read.
    (rf"\G((?:{_QUOTED}|(?<=\w)[\w.]|(?![+-]?{_NUMBER})[^'\"])*+)[+-]?{_NUMBER}(?![\w.])", "$1 0"),
    # Keys that are no text.
    (rf"\G((?:{_QUOTED}|(?!\b(?:0|None|True|False)\s*:)[^'\"])*+)\b(?:0|None|True|False)\s*:", '$1"":'),
]
#: Two adjacent strings made one, the first such pair of a cell. Strings in
#: different quotes are joined if the second holds none of the first one's.
_BEFORE = rf"""^((?:(?:{_QUOTED})(?!\s*+['"])|[^'"])*+)"""
_ADJACENT = [
    (rf"""{_BEFORE}'((?:[^'\\]++|\\.)*+)'\s*+'""", "$1'$2"),
    (rf"""{_BEFORE}"((?:[^"\\]++|\\.)*+)"\s*+\"""", '$1"$2'),
    (rf"""{_BEFORE}'((?:[^'\\]++|\\.)*+)'\s*+"((?:[^"'\\]++|\\.)*+)\"""", "$1'$2$3'"),
    (rf"""{_BEFORE}"((?:[^"\\]++|\\.)*+)"\s*+'((?:[^"'\\]++|\\.)*+)'""", '$1"$2$3"'),
]
#: Joins of adjacent strings that a cell may need.
_MOST_ADJACENT = 4

#: Escapes of Python strings that JSON lacks, each after an even number of
#: backslashes. Code points go behind a mark and are resolved once parsed.
_MARK = "\x01"
_ESCAPED = r"(?<!\\)((?:\\\\)*+)\\"
_ESCAPES = [
    (_ESCAPED + "a", r"$1\\u0007"),
    (_ESCAPED + "v", r"$1\\u000b"),
    (_ESCAPED + "U([0-9a-fA-F]{8})", f"$1{_MARK}U$2;"),
    (_ESCAPED + "([0-7]{1,3})", f"$1{_MARK}O$2;"),
    # Any other character keeps its backslash.
    (_ESCAPED + r"""([^\\'"bfnrtxu])""", r"$1\\\\$2"),
]

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}
_ENVELOPE = "struct<v: array<array<variant>>, end: int>"
_TYPED_ENVELOPE = "struct<v: array<array<struct<State: string>>>, end: int>"


def _rewritten(stripped: Column) -> Column:
    """The cell with what Python allows and JSON lacks written as JSON."""
    for pattern, plain in _ADJACENT * _MOST_ADJACENT + _REWRITTEN:
        stripped = F.regexp_replace(stripped, pattern, plain)
    return stripped


def _with_json_escapes(text: Column) -> Column:
    for pattern, plain in _ESCAPES:
        text = F.regexp_replace(text, pattern, plain)
    return text


def _resolved(text: Column) -> Column:
    """``text`` with its marked code points as characters."""

    def character(part: Column) -> Column:
        digits = F.regexp_extract(part, "^[UO]([0-9a-fA-F]+);", 1)
        code = F.when(part.startswith("U"), digits).otherwise(F.lpad(F.conv(digits, 8, 16), 8, "0"))
        rest = F.regexp_replace(part, "^[UO][0-9a-fA-F]+;", "")
        return F.when(digits == "", F.concat(F.lit(_MARK), part)).otherwise(F.concat(F.decode(F.unhex(code), "UTF-32"), rest))

    parts = F.split(text, _MARK)
    whole = F.concat(F.get(parts, F.lit(0)), F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), character), ""))
    return F.when(text.contains(_MARK), whole).otherwise(text)


def _as_json(stripped: Column) -> Column:
    without_tokens = F.regexp_replace(stripped, PY_TOKEN_PATTERN, "$1null$2")
    return F.regexp_replace(without_tokens, HEX_ESCAPE_PATTERN, "$1\\\\u00$2")


def _envelope(stripped: Column) -> Column:
    return F.concat(F.lit('{"v": ['), _as_json(stripped), F.lit('], "end": 1}'))


def _is_list(stripped: Column, parsed: Column) -> Column:
    """Whether the cell is one list and nothing else."""
    return stripped.startswith("[") & stripped.endswith("]") & (parsed["end"] == 1) & (F.size(parsed["v"]) == 1)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often it is used.

    Catalyst would otherwise evaluate a parse that appears in both a
    condition and a branch once per appearance.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def decode_entries(c: Column | str, times: bool = False) -> Column:
    """``array<variant>`` of the cell's top-level entries, or null.

    With ``times``, ``datetime.datetime(...)`` calls become objects that hold
    their numbers as text under :data:`PRINTED_TIME`, else null.
    """
    s = strip(col_of(c))

    def parse(text: Column) -> Column:
        if times:
            text = F.regexp_replace(text, TIME_PATTERN, f'$1{{"{PRINTED_TIME}": "$2"}}')
            text = F.when(text.contains("\\"), _with_json_escapes(text)).otherwise(text)
        parsed = F.from_json(_envelope(text), _ENVELOPE, _JSON_OPTIONS)
        return _let(parsed, lambda p: F.when(_is_list(s, p), F.get(p["v"], F.lit(0))))

    return F.coalesce(parse(s), F.when(s.startswith("[") & s.endswith("]"), parse(_rewritten(s))))


def decoded_states(c: Column | str) -> Column:
    """Normalised ``State`` of each top-level entry, or null if undecodable.

    Entries that are no dict, or whose dict has no ``State``, give null.
    """
    s = strip(col_of(c))
    typed = F.from_json(_envelope(s), _TYPED_ENVELOPE, _JSON_OPTIONS)

    def states(t: Column) -> Column:
        typed_ok = _is_list(s, t) & F.get(t["v"], F.lit(0)).isNotNull()
        fast = F.transform(F.get(t["v"], F.lit(0)), lambda e: norm(e["State"]))
        return F.when(typed_ok, fast).otherwise(entry_states(decode_entries(s)))

    return _let(typed, states)


def entry_states(entries: Column) -> Column:
    """Normalised text ``State`` of each entry (null for non-dicts)."""
    return F.transform(
        entries, lambda e: norm(F.try_variant_get(e, "$.State", "string"))
    )


def text_states(entries: Column) -> Column:
    """Normalised ``State`` of each entry whose ``State`` is text, else null."""

    def state_if_text(e: Column) -> Column:
        value = F.try_variant_get(e, "$.State", "variant")
        return F.when(
            F.schema_of_variant(value) == "STRING",
            norm(F.try_variant_get(e, "$.State", "string")),
        )

    return F.transform(entries, state_if_text)


def count_state(states: Column, state: str) -> Column:
    """How many entries have normalised ``State`` equal to ``state``."""
    return F.coalesce(F.size(F.filter(states, lambda s: s == F.lit(state))), F.lit(0)).cast(
        "long"
    )


def patch_count(c: Column | str, state: str) -> Column:
    """Entries of a patch-list cell whose normalised ``State`` is ``state``."""
    return count_state(decoded_states(c), state)


def patch_ok(c: Column | str) -> Column:
    """False when the stripped cell is non-empty and does not decode."""
    cell = col_of(c)
    s = strip(cell)
    return cell.isNull() | (s == "") | decoded_states(cell).isNotNull()


def _text_of(entry: Column, path: str) -> Column:
    """The text at ``path``; null where the value is no text."""
    value = F.try_variant_get(entry, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(entry, path, "string"))


def printed_time(numbers: Column) -> Column:
    """The UTC time that ``year, month, day[, hour[, minute[, second[, microsecond]]]]`` stands for.

    Null unless the numbers make a valid time.
    """
    parts = F.transform(F.split(F.regexp_replace(numbers, r"[\s,]+$", ""), ","), lambda part: F.trim(part).try_cast("int"))

    def part(at: int) -> Column:
        return F.when(F.size(parts) > at, F.get(parts, F.lit(at))).otherwise(F.lit(0))

    seconds = part(5) + (part(6) / F.lit(1_000_000)).cast("decimal(7,6)")
    valid = F.size(parts).between(3, 7) & (part(0) > 0) & part(5).between(0, 59) & part(6).between(0, 999_999)
    time = F.try_make_timestamp(part(0), part(1), part(2), part(3), part(4), seconds.cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(valid, time)


def patch_entries(c: Column | str, state: str) -> Column:
    """``title`` and ``installed`` of the entries that :func:`patch_count` counts.

    Null when the cell does not decode. A title that is no text, and an
    ``InstalledTime`` that is no valid ``datetime.datetime(...)``, is null.
    """
    counted = F.filter(
        decode_entries(c, times=True), lambda e: norm(F.try_variant_get(e, "$.State", "string")) == F.lit(state)
    )
    return F.transform(
        counted,
        lambda e: F.struct(
            _resolved(_text_of(e, "$.Title")).alias("title"),
            printed_time(F.try_variant_get(e, f"$.InstalledTime['{PRINTED_TIME}']", "string")).alias("installed"),
        ),
    )
