"""Match many regular expressions against a text in a single pass.

Rule files use Python's regex dialect, whose word boundaries and offsets differ from the JVM's, and one ``rlike`` per
pattern would scan every message a hundred times. Matching therefore runs in an Arrow UDF, where a single Aho-Corasick
scan for the patterns' literal prefixes selects the candidate patterns and offsets.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, get, struct, transform
from pyspark.sql.pandas.types import from_arrow_type

from threadmill.functions.expressions import bind, nested_literal

_LITERAL_PREFIX = re.compile(r"(?:\\b)?([^\\.^$*+?{}\[\]|()]+)(?![?*{])")
_DIGIT_PREFIX = re.compile(r"(?:\\b)?\\d(?![?*{])")
# Matches an inline comment, or an alternation that is not clearly inside a group.
_ALTERNATION_OR_COMMENT = re.compile(r"\(\?#|\|(?![\w |]*\))")
_NON_ASCII_DIGITS = re.compile(r"[^\x00-\x7f\D]")
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "number": pa.int32(),
            "text": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def find_patterns(
    text: Column, pattern_lists: Sequence[Sequence[str]], losers: bool = False
) -> Column:
    """Return an array with the leftmost match in ``text`` of each list's first matching pattern, ignoring case.

    If ``losers`` is true, also include matches of later patterns in each list, with ``wins`` set to false.
    """
    patterns = [pattern for group in pattern_lists for pattern in group]
    list_ids = nested_literal(
        [list_id for list_id, group in enumerate(pattern_lists) for _ in group],
        "array<int>",
    )
    positions = nested_literal(
        [position for group in pattern_lists for position in range(len(group))],
        "array<bigint>",
    )

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = build_matcher(patterns)
        for batch in batches:
            yield pa.array(
                [search(item or "") for item in batch.to_numpy(zero_copy_only=False)],
                _MATCHES_TYPE,
            )

    def annotate_matches(raw_matches: Column) -> Column:
        def annotate_match(match: Column, index: Column) -> Column:
            list_id = list_ids[match["number"]]
            prev_list_id = list_ids[get(raw_matches, index - 1)["number"]]
            return struct(
                list_id.alias("list_no"),
                positions[match["number"]].alias("pattern_pos"),
                (~list_id.eqNullSafe(prev_list_id)).alias("wins"),
                match["text"].alias("matched_text"),
                match["start"].alias("span_start"),
                match["end"].alias("span_end"),
            )

        return transform(raw_matches, annotate_match)

    matches = bind(
        arrow_udf(search_batches, from_arrow_type(_MATCHES_TYPE))(text),
        annotate_matches,
    )
    return matches if losers else F.filter(matches, lambda match: match["wins"])


def build_matcher(patterns: Sequence[str]) -> Callable[[str], list[tuple]]:
    """Build a function that returns the index, leftmost match and span of each matching pattern, in pattern order."""
    regexes = [re.compile(pattern, re.IGNORECASE) for pattern in patterns]
    indices_by_prefix = defaultdict(list)
    for index, pattern in enumerate(patterns):
        for prefix in get_match_prefixes(pattern):
            indices_by_prefix[prefix].append(index)
    unprefixed_indices = indices_by_prefix.pop("", [])
    automaton = ahocorasick.Automaton()
    for prefix, indices in indices_by_prefix.items():
        automaton.add_word(prefix, (len(prefix) - 1, indices))
    automaton.make_automaton()

    def search(text: str) -> list[tuple]:
        folded = fold_case(text)
        matches = {i: regexes[i].search(text) for i in unprefixed_indices}
        # Offsets are valid in the original text unless case folding lengthened it.
        offsets_aligned = len(folded) == len(text)
        for end_index, (offset, indices) in (
            automaton.iter(folded) if indices_by_prefix else ()
        ):
            for i in indices:
                if offsets_aligned and not matches.get(i):
                    matches[i] = regexes[i].match(text, end_index - offset)
                elif i not in matches:
                    matches[i] = regexes[i].search(text)
        return [
            (i, match[0], *match.span())
            for i in sorted(matches)
            if (match := matches[i])
        ]

    return search


def fold_case(text: str) -> str:
    """Normalize text so that strings equivalent under case-insensitive matching compare equal.

    Non-ASCII digits are replaced with 0, since hundreds of extra prefixes would slow down the scan.
    """
    folded = text.replace("İ", "i").replace("ı", "i").casefold()
    return folded if folded.isascii() else _NON_ASCII_DIGITS.sub("0", folded)


def get_literal_prefix(pattern: str) -> str:
    """Return the case-folded literal prefix, or "" if there is none or an alternation or comment makes it unsafe."""
    prefix_match = not _ALTERNATION_OR_COMMENT.search(
        pattern
    ) and _LITERAL_PREFIX.match(pattern)
    return fold_case(prefix_match[1]) if prefix_match else ""


def get_match_prefixes(pattern: str) -> list[str]:
    """Return the case-folded prefixes a match can start with: either the digits or the pattern's literal prefix."""
    if _DIGIT_PREFIX.match(pattern) and not _ALTERNATION_OR_COMMENT.search(pattern):
        return list(string.digits)
    return [get_literal_prefix(pattern)]
