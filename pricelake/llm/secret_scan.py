"""Detect credentials in text using only built-in Spark functions and no shuffle.

Three regexes match assignments, access keys and long hexadecimal strings. In addition, every long
run of one character class is a candidate, reported if any of its windows has high Shannon entropy
and no allow-list pattern matches it. The sliding window keeps one count per symbol in the class,
and each step updates two of those counts.
"""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    concat,
    exists,
    get,
    greatest,
    instr,
    isnotnull,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from pricelake.functions.control import let
from pricelake.llm.corpus import text_or_empty


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` with its ``window`` size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


# Twenty random characters average 3.4 bits of entropy in hexadecimal and 4.0 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)

# Candidates that match any of these patterns are ignored, regardless of entropy.
ALLOW_LIST = (
    r"^[0-9+/_-]++$",  # numbers and dates
    r"^(?:[A-Z]?[a-z]{2,}+|[+/_-])++$",  # words and identifiers in camel case
    r"^[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]*+)[0-9]*+(?:[+/_-]++|$))++$",  # paths and constants
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # Subresource Integrity hashes
    r"(?i)example|placeholder|abcdefgh|01234567",  # placeholder values and alphabets
)

_PART_STEP = 256
_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++"""
_LONG_VALUE_PATTERN = r"""^[^:=]++[:=] *+["']?+.{12}"""
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}+"
_HEX_RUN_PATTERN = r"[0-9a-f]{16,}+"


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``), for each row.

    Offsets are zero-based code points, and ends are exclusive. Spans are sorted by start and then
    by kind: ``assign`` (name and value), ``access``, ``hex`` and those of ``classes``. The first
    three are always reported; an entropy span is dropped if it is allow-listed or an earlier span
    covers it. Null and empty texts have no spans.
    """
    text = text_or_empty()
    regex_spans = {
        "assign": _find_match_spans(
            text, _ASSIGNMENT_PATTERN, lambda match: match.rlike(_LONG_VALUE_PATTERN)
        ),
        "access": _find_match_spans(text, _ACCESS_KEY_PATTERN, isnotnull),
        "hex": _find_match_spans(text, _HEX_RUN_PATTERN, isnotnull),
    }
    entropy_spans = {
        c.kind: _find_high_entropy_spans(text, c, allow_list) for c in classes
    }
    ranked = [
        _label_spans(*entry, rank)
        for rank, entry in enumerate((regex_spans | entropy_spans).items())
    ]
    spans = let(
        sort_array(concat(*ranked)), lambda x: _drop_covered_spans(x, len(regex_spans))
    )
    return docs.select("doc_id", spans.alias("spans"))


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum window entropy of a string over ``alphabet``, in bits per character.

    The entropy is log2(window) - sum(c * log2(c)) / window over the symbol counts c, so each step
    only updates that sum for the symbols entering and leaving the window.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = array(*(lit(curr - prev) for prev, curr in zip(terms, terms[1:])))

    def slide_window(state: Column, step: Column) -> Column:
        counts = state["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        decrease = coalesce(get(deltas, get(counts, outgoing) - 1), lit(0.0))
        change = when(incoming == outgoing, 0.0).otherwise(
            get(deltas, counts[incoming]) - decrease
        )
        total = state["total"] + change
        updated_counts = transform(
            counts,
            lambda n, i: n + (i == incoming).cast("int") - (i == outgoing).cast("int"),
        )
        return _entropy_state(
            updated_counts, total, least(state["least"], when(step["is_full"], total))
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("enters"),
                coalesce(get(symbols, i - window), lit(-1)).alias("leaves"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    initial = _entropy_state(
        array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
    )
    return (
        math.log2(window)
        - aggregate(let(symbols, build_steps), initial, slide_window)["least"] / window
    )


def _entropy_state(counts: Column, total: Column, min_total: Column) -> Column:
    return struct(
        counts.alias("counts"), total.alias("total"), min_total.alias("least")
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    # Every window fits in one of these overlapping chunks, so a long run is never expanded at once.
    chunk_pattern = f"(?=(.{{{char_class.window},{_PART_STEP + char_class.window - 1}}})).{{1,{_PART_STEP}}}"

    def is_likely_secret(run: Column) -> Column:
        chunks = regexp_extract_all(run, lit(chunk_pattern), 1)
        has_high_entropy = exists(
            chunks,
            lambda x: peak_entropy(x, char_class.alphabet, char_class.window)
            >= char_class.min_entropy,
        )
        return when(run.rlike(allow_pattern), False).otherwise(has_high_entropy)

    char_regex = _build_regex_class(char_class.alphabet)
    return _find_match_spans(
        text,
        f"(?<!{char_regex}){char_regex}{{{char_class.window},}}+",
        is_likely_secret,
    )


def _build_regex_class(alphabet: str) -> str:
    """Build a regex character class from ranges, as Java tests listed characters one by one."""
    codes = set(map(ord, alphabet))
    starts = sorted(code for code in codes if code - 1 not in codes)
    ends = sorted(code for code in codes if code + 1 not in codes)
    ranges = (rf"\x{{{start:x}}}-\x{{{end:x}}}" for start, end in zip(starts, ends))
    return f"[{''.join(ranges)}]"


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return (``start``, ``end``) for each leftmost non-overlapping match passing ``predicate``.

    Spark does not return match offsets, so they are computed as a running sum of match and gap
    lengths. The second regex pass, which finds the gaps, only runs on texts with an accepted match.
    """

    def evaluate_match(match: Column) -> Column:
        return struct(length(match).alias("length"), predicate(match).alias("accepted"))

    def to_span(match: Column, end: Column) -> Column:
        bounds = struct((end - match["length"]).alias("start"), end.alias("end"))
        return when(match["accepted"], bounds)

    def locate_matches(matches: Column) -> Column:
        gaps = split(text, pattern)
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + match["length"]
        )
        spans = array_compact(
            zip_with(matches, _prefix_scan(strides, lambda a, b: a + b), to_span)
        )
        return when(array_contains(matches["accepted"], True), spans).otherwise(array())

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), evaluate_match),
        locate_matches,
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum of non-negative numbers with a Hillis-Steele scan.

    This is O(n log n), whereas appending to an accumulator array would be O(n^2).
    """

    def scan_level(acc: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(levels, items, scan_level)

    return let(values, scan)


def _label_spans(kind: str, spans: Column, rank: int) -> Column:
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"),
            lit(rank).alias("rank"),
            span["end"].alias("end"),
            lit(kind).alias("kind"),
        ),
    )


def _drop_covered_spans(spans: Column, num_exempt_ranks: int) -> Column:
    def filter_span(span: Column, max_prior_end: Column) -> Column:
        fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        should_keep = (span["rank"] < num_exempt_ranks) | (span["end"] > max_prior_end)
        return when(should_keep, struct(*fields))

    max_prior_ends = _prefix_scan(array_prepend(spans["end"], 0), greatest)
    return array_compact(zip_with(spans, max_prior_ends, filter_span))
