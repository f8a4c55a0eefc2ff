"""Find license texts and notices in documents by patience alignment with templates."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.arrays import Ragged, is_run_start
from forecourt.llm.corpus import frugal, valid_utf8_text, with_identity
from forecourt.llm.license_templates import TEMPLATES, Template
from forecourt.llm.texts import find_runs, hash_runs, in_range, lower_ascii, text_blocks

Pair = tuple[int, int]

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    max_gap: int = 8,
) -> DataFrame:
    """Return each row's `doc_id`, its `matches` in text order, and their distinct `licenses`.

    A match holds the `license`, the `coverage` (the fraction of template words that were aligned)
    and the `start` and `stop` byte offsets. It must reach `min_coverage` and contain all the
    template's required words, and never spans more than `max_gap` consecutive words that appear in
    no template. Overlapping matches are resolved by the highest count of aligned minus missing
    words, with ties broken by template order. Case, punctuation and line breaks are ignored.

    Null and empty texts have no matches. Duplicate rows are scanned separately. No shuffle is needed.
    """
    scanner = _Scanner(templates, min_coverage, max_gap)

    @frugal
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            yield pa.record_batch(
                [rows["doc_id"], scanner.matches(block)], _SCAN_SCHEMA
            )

    texts = with_identity(docs).select("doc_id", valid_utf8_text())
    scan_results = texts.mapInArrow(scan, from_arrow_schema(_SCAN_SCHEMA))
    return scan_results.withColumn(
        "licenses", sort_array(array_distinct("matches.license"))
    )


def _words(texts: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Split texts into alphanumeric words and return their hashes and start and stop offsets."""
    texts = lower_ascii(texts)
    data = texts.values
    is_word_byte = in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
    # These UTF-8 lead bytes start punctuation and symbols, such as curly quotes and no-break spaces.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)
        ] = False
    starts, lengths = find_runs(texts, is_word_byte)
    return hash_runs(texts, starts, lengths), starts.values, starts.values + lengths


class _Scanner:
    """Prefilters text regions by word overlap with the templates and aligns only the candidates."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, max_gap: int
    ) -> None:
        self._names, template_texts, required = zip(*templates)
        self._wordings, self._required = (
            _words(Ragged.from_binary(pa.array(texts)))[0]
            for texts in (template_texts, required)
        )
        if not self._wordings.counts.all() or not 0 < min_coverage <= 1:
            raise ValueError("need words in every template and 0 < min_coverage <= 1")
        self._vocabulary, word_ids = np.unique(
            self._wordings.values, return_inverse=True
        )
        self._stock = np.zeros((len(templates), len(self._vocabulary)), np.int64)
        np.add.at(self._stock, (self._wordings.owners(), word_ids), 1)
        self._needed = np.ceil(min_coverage * self._wordings.counts - 1e-9)
        self._max_gap = max_gap

    def matches(self, texts: Ragged) -> list[list[dict]]:
        """Return the license matches for each text."""
        words, starts, stops = _words(texts)
        word_ids = (
            pc.index_in(words.values, pa.array(self._vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(word_ids >= 0)
        text_indices = np.searchsorted(words.offsets, hits, "right") - 1
        is_region_start = is_run_start(text_indices)
        is_region_start[1:] |= np.diff(hits) > self._max_gap + 1
        regions = Ragged(hits, np.append(np.flatnonzero(is_region_start), len(hits)))

        # An alignment cannot use a word more often than its highest count in any template.
        distinct_words, word_counts = regions.with_values(word_ids[hits]).tally()
        capped = distinct_words.with_values(
            np.minimum(word_counts, self._stock.max(axis=0)[distinct_words.values])
        )
        candidate_regions = np.flatnonzero(capped.reduce() >= self._needed.min())
        entries = distinct_words.with_values(np.arange(len(word_counts))).take(
            candidate_regions
        )
        template_counts = self._stock[:, distinct_words.values[entries.values]]
        overlap = np.minimum(template_counts, word_counts[entries.values])
        is_candidate = entries.with_values(overlap.T).reduce() >= self._needed

        results: list[list[dict]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            region = regions.row(candidate_regions[row])
            text_index = text_indices[regions.offsets[candidate_regions[row]]]
            template_ids = np.flatnonzero(is_candidate[row])
            for first, last, name, coverage in self._best(
                words.values[region], template_ids
            ):
                start, stop = (
                    starts[region[first]],
                    stops[region[last]],
                ) - texts.offsets[text_index]
                results[text_index].append(
                    {
                        "license": name,
                        "coverage": coverage,
                        "start": start,
                        "stop": stop,
                    }
                )
        return results

    def _best(self, region: np.ndarray, template_ids: np.ndarray) -> list[tuple]:
        """Greedily select the best match in a region, then repeat on either side of it."""
        words = region.tolist()
        selected = []
        pending_spans = [(0, len(region))]
        while pending_spans:
            low, high = pending_spans.pop()
            matches = [
                match
                for template_id in template_ids
                if (match := self._fit(words[low:high], template_id))
            ]
            if matches:
                _, first, last, name, coverage = max(
                    matches, key=lambda match: match[0]
                )
                selected.append((low + first, low + last, name, coverage))
                pending_spans += [(low, low + first), (low + last + 1, high)]
        return sorted(selected)

    def _fit(self, words: list[int], template_id: int) -> tuple | None:
        """Return the first alignment with enough coverage and all required words, or None.

        Sliding windows of twice the template's length keep its words unique when a notice repeats.
        """
        template = self._wordings.row(template_id).tolist()
        required = self._required.row(template_id).tolist()
        step = max(1, len(template) // 2)
        for left in range(0, len(words) - int(self._needed[template_id]) + 1, step):
            window = words[left : left + 2 * len(template)]
            if not set(required) <= set(window):
                continue
            pairs = align(window, template)
            has_required = set(required) <= {
                template[position] for _, position in pairs
            }
            if (
                len(pairs) >= self._needed[template_id]
                and has_required
                and pairs[0][0] < step
            ):
                score = 2 * len(pairs) - len(template)
                coverage = len(pairs) / len(template)
                return (
                    score,
                    left + pairs[0][0],
                    left + pairs[-1][0],
                    self._names[template_id],
                    coverage,
                )
        return None


def align(text: Sequence, template: Sequence) -> list[Pair]:
    """Return the ascending index pairs where `text` and `template` match, using patience alignment.

    Words that occur exactly once in each sequence are anchors, and the longest subsequence of them
    that is in order in both is kept. Matches are then extended from the anchors into each gap, and
    the remainder is aligned the same way, since more words are unique there. A gap without unique
    words falls back to a longest common subsequence.
    """
    pairs: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        low, high, start, stop = gaps.pop()
        while 0 < low < high and start < stop and text[low] == template[start]:
            pairs.append((low, start))
            low, start = low + 1, start + 1
        while (
            low < high < len(text)
            and start < stop
            and text[high - 1] == template[stop - 1]
        ):
            high, stop = high - 1, stop - 1
            pairs.append((high, stop))

        text_index, template_index = _index_word_positions(
            text, low, high
        ), _index_word_positions(template, start, stop)
        common = [
            (positions, template_index[word])
            for word, positions in text_index.items()
            if word in template_index
        ]
        unique = [(a[0], b[0]) for a, b in common if len(a) == len(b) == 1]
        anchors = _longest_increasing_subsequence(
            unique or [(i, j) for a, b in common for i in a for j in b]
        )
        pairs += anchors
        if unique:
            boundaries = [(low - 1, start - 1), *anchors, (high, stop)]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:])
                if next_i > i + 1 and next_j > j + 1
            ]
    return sorted(pairs)


def _index_word_positions(
    words: Sequence, start: int, stop: int
) -> dict[object, list[int]]:
    positions = defaultdict(list)
    for position in range(start, stop):
        positions[words[position]].append(position)
    return positions


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Find the longest chain of pairs strictly increasing in both indices, by patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for pair in sorted(pairs, key=lambda pair: (pair[0], -pair[1])):
        pile = bisect_left(pile_tops, pair[1])
        if pile_tops[pile : pile + 1] != [pair[1]]:
            pile_tops[pile : pile + 1] = [pair[1]]
            chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]
