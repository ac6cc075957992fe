"""Question templates: texts whose numbers, names and units are replaced by typed placeholders.

Tokens are case-folded words, and punctuation is ignored. A *number* is a run of digits, with any
inner separators, or a number word. A *unit* comes from a fixed list. A *name* is any capitalised
word that is not a function word. This heuristic needs no language model, and sentence-initial words
are harmless because they are tagged as names in both a benchmark item and its copy. A second view
leaves names unmasked to detect copies that were converted to upper or lower case.

A substituted value may have a different word count, such as "twenty five" or "Mary Ann". Both views
are therefore compared twice: word by word, and with each run of one type merged into a single slot.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np

from hivegauge.llm import characters
from hivegauge.llm.arrays import (
    to_code_points,
    find_equal_runs,
    hash_spans,
    hash_windows,
    mix64,
    lengths_to_parent_indices,
    ranges,
)

WORD, NUMBER, NAME, UNIT, FUNCTION_WORD = range(5)

# English words that are classified by lookup rather than by word shape.
_WORDS_BY_KIND = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen""",
    UNIT: """mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters
        centimetre centimetres meter meters metre metres kilometer kilometers kilometre kilometres
        inch inches ft foot feet yd yard yards mile miles mph acre acres hectare hectares
        mg g kg milligram milligrams gram grams kilogram kilograms ton tons tonne tonnes
        oz ounce ounces lb lbs pound pounds
        ml l milliliter milliliters millilitre millilitres liter liters litre litres
        cup cups pint pints quart quarts gallon gallons
        ms sec second seconds min minute minutes h hr hrs hour hours day days week weeks
        month months year years
        $ € £ ¥ usd eur gbp cent cents dollar dollars euro euros yen
        % percent ° degree degrees celsius fahrenheit kelvin
        watt watts kw kwh volt volts joule joules calorie calories""",
    FUNCTION_WORD: """a an the this that these those each every all some no there
        i you he she it we they his her its our their my your
        how what when where which who why if then and but or so as
        at by for from in of on to with after before
        is are was were do does did has have had can will""",
}
_UNIT_SYMBOLS = [ord(symbol) for symbol in "$€£¥%°"]
_NUMBER_SEPARATORS = [ord(symbol) for symbol in ".,/:"]
_MAX_FILTER_BITS = 26

# A view is defined by the token kinds that it replaces with placeholders.
View = tuple[int, ...]
_VIEWS = (NUMBER, UNIT, NAME), (NUMBER, UNIT)


class HashTable:
    """A multiset of 64-bit hashes with vectorised lookup."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        self._shift = 64 - min(len(hashes).bit_length() + 6, _MAX_FILTER_BITS)
        self._occupied = np.zeros(1 << (64 - self._shift), bool)
        self._occupied[hashes >> self._shift] = True

    def join(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and table indices of all pairs of equal hashes."""
        candidates = np.flatnonzero(
            self._occupied.take((probes >> self._shift).view(np.int64))
        )
        starts = np.searchsorted(self._sorted, probes[candidates])
        counts = np.searchsorted(self._sorted, probes[candidates], "right") - starts
        return np.repeat(candidates, counts), self._order[ranges(starts, counts)]


class Tokens(NamedTuple):
    """The concatenated tokens of several texts. ``length`` is the number of words per token."""

    value: np.ndarray
    kind: np.ndarray
    length: np.ndarray
    borders: np.ndarray

    def slots(self, view: View) -> np.ndarray:
        return np.isin(np.arange(FUNCTION_WORD), view).take(self.kind)

    def template(self, view: View) -> np.ndarray:
        return np.where(self.slots(view), self.kind, self.value)

    def merged(self, view: View) -> "Tokens":
        """Merge each run of same-kind slots into one token, including "a hundred and five"."""
        is_boundary = np.zeros(len(self.kind) + 1, bool)
        is_boundary[self.borders] = True
        kind = self.kind.copy()
        conjunction, *scales = _tokenize_by_shape(
            ["and hundred thousand million billion"]
        ).value
        and_idx = np.flatnonzero(self.value[1:-1] == conjunction) + 1
        in_number = np.isin(self.value[and_idx - 1], scales) & (
            kind[and_idx + 1] == NUMBER
        )
        kind[and_idx[in_number & ~is_boundary[and_idx] & ~is_boundary[and_idx + 1]]] = (
            NUMBER
        )
        is_boundary[1:-1] |= (kind[1:] != kind[:-1]) | ~self._replace(kind=kind).slots(
            view
        )[1:]

        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        length = np.diff(boundaries)
        value = self.value[starts]
        runs = np.flatnonzero(length > 1)
        offsets = ranges(1, length[runs] - 1)
        run = np.repeat(runs, length[runs] - 1)
        np.add.at(
            value,
            run,
            mix64(self.value[starts[run] + offsets] + offsets.view(np.uint64)),
        )
        return Tokens(
            value, kind[starts], length, np.searchsorted(starts, self.borders)
        )


def tokenize(texts: Sequence[str]) -> Tokens:
    tokens = _tokenize_by_shape(texts)
    word_table, kinds = _build_word_lookup()
    token_idx, entry_idx = word_table.join(tokens.value)
    tokens.kind[token_idx] = np.where(
        kinds[entry_idx] == FUNCTION_WORD, WORD, kinds[entry_idx]
    )
    return tokens


@cache
def _build_word_lookup() -> tuple[HashTable, np.ndarray]:
    lexicon = _tokenize_by_shape(list(_WORDS_BY_KIND.values()))
    return HashTable(lexicon.value), np.repeat(
        list(_WORDS_BY_KIND), np.diff(lexicon.borders)
    )


def _tokenize_by_shape(texts: Sequence[str]) -> Tokens:
    # Expand the sharp s to "ss", because upper-casing does the same and is not reversible.
    normalized = [
        characters.normalize_unicode(text).replace("ß", "ss") for text in texts
    ]
    points, offsets = to_code_points(normalized)
    classes = characters.classify_code_points(points)
    shape = np.minimum(classes, characters.LOWER) * (classes >= characters.DIGIT)
    is_digit = classes == characters.DIGIT
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    shape[between_digits[np.isin(points[between_digits], _NUMBER_SEPARATORS)]] = (
        characters.DIGIT
    )
    other_idx = np.flatnonzero(classes == characters.OTHER)
    shape[other_idx[np.isin(points[other_idx], _UNIT_SYMBOLS)]] = characters.PUNCTUATION

    starts, lengths = find_equal_runs(shape)
    is_token = shape[starts] > 0
    starts, ends = starts[is_token], (starts + lengths)[is_token]
    kind = np.full(len(starts), WORD, np.uint8)
    kind[is_digit[starts]] = NUMBER
    kind[
        (classes[starts] == characters.UPPER) & (classes[ends - 1] == characters.LOWER)
    ] = NAME
    value = hash_spans(characters.fold_case(points), starts, ends)
    return Tokens(
        value, kind, np.ones(len(kind), np.uint8), np.searchsorted(starts, offsets)
    )


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a passage as a copy of a benchmark item.

    Templates are compared in windows of ``window`` tokens, or whole if an item is shorter. Windows
    with fewer than ``min_words`` ordinary words, as in a table of numbers, are uninformative and
    skipped. A passage's matching windows must cover ``min_tokens`` of the item's tokens or
    ``min_share`` of them. In addition, at least ``min_consistency`` of the covered slots must
    follow a single one-to-one substitution of values.
    """

    window: int = 8
    min_words: int = 3
    min_tokens: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.75


class ContaminationMatch(NamedTuple):
    """A text's best-matching passage for a benchmark item. ``text`` and ``item`` are indices."""

    text: int
    item: int
    share: float
    slots_changed: int


class TemplateIndex:
    """Index of benchmark items' template windows: the build side of a hash join with texts."""

    def __init__(self, items: Sequence[str], rule: ContaminationRule):
        tokens = tokenize(items)
        self._by_word = _WindowIndex(tokens, _VIEWS, rule)
        self._by_run = {
            view: _WindowIndex(tokens.merged(view), [view], rule) for view in _VIEWS
        }

    def leaks(self, texts: Sequence[str]) -> list[ContaminationMatch]:
        """Return the best match for each contaminated (text, item) pair."""
        tokens, best = tokenize(texts), {}
        run_matches = (
            index.leaks(tokens.merged(view)) for view, index in self._by_run.items()
        )
        for match in chain(
            self._by_word.leaks(tokens), chain.from_iterable(run_matches)
        ):
            previous = best.get(match[:2], match)
            best[match[:2]] = max(
                previous, match, key=lambda x: (x.share, -x.slots_changed)
            )
        return list(best.values())


class _WindowIndex:
    """Index of item windows in the given views. Probe texts must be tokenised the same way."""

    def __init__(self, tokens: Tokens, views: Sequence[View], rule: ContaminationRule):
        self._rule = rule
        self._tokens = tokens
        self._views = views
        self._sizes = np.diff(self._tokens.borders)
        self._item_at = lengths_to_parent_indices(self._sizes)
        self._lengths = np.bincount(self._item_at, tokens.length)
        widths = np.minimum(self._sizes, rule.window)
        self._windows = []
        for view in views:
            template = tokens.template(view)
            n_words_before = np.concatenate([[0], np.cumsum(~tokens.slots(view))])
            for width in np.unique(widths[widths > 0]).tolist():
                mask = widths == width
                starts = ranges(
                    self._tokens.borders[:-1][mask], self._sizes[mask] - width + 1
                )
                n_words = n_words_before[starts + width] - n_words_before[starts]
                starts = starts[n_words >= rule.min_words]
                table = HashTable(hash_windows(template, width)[starts])
                self._windows.append((view, width, table, starts))

    def leaks(self, tokens: Tokens) -> Iterator[ContaminationMatch]:
        """Yield a match for each passage that satisfies the contamination rule."""
        rule, item_tokens = self._rule, self._tokens
        for text, item, text_pos, item_pos in self._passages(tokens):
            covered = np.unique(item_pos)
            if (
                len(covered) < rule.min_tokens
                and len(covered) / self._sizes[item] < rule.min_share
            ):
                continue
            is_slot = item_tokens.kind[item_pos] != WORD
            old = item_tokens.value[item_pos]
            new = tokens.value[text_pos]
            # A merged run at either end may include words from outside the passage.
            is_reliable = is_slot.copy()
            is_reliable[[0, -1]] &= tokens.length[text_pos[[0, -1]]] == 1
            if (
                slot_consistency(old[is_reliable].tolist(), new[is_reliable].tolist())
                >= rule.min_consistency
            ):
                coverage = item_tokens.length[covered].sum() / self._lengths[item]
                yield ContaminationMatch(
                    text,
                    item,
                    float(coverage),
                    int(np.count_nonzero(is_slot & (old != new))),
                )

    def _passages(
        self, tokens: Tokens
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Group window hits by similar offset and yield text, item and aligned token positions."""
        templates = {view: tokens.template(view) for view in self._views}
        hits = [np.empty((4, 0), np.int64)]
        for view, width, table, starts in self._windows:
            pos, entry = table.join(hash_windows(templates[view], width))
            text = np.searchsorted(tokens.borders, pos, "right") - 1
            matches = np.stack(
                [text, starts[entry], pos - starts[entry], np.full(len(pos), width)]
            )
            hits.append(matches[:, pos + width <= tokens.borders[text + 1]])
        hits = np.concatenate(hits, axis=1)
        text, start, offset, width = hits[
            :, np.lexsort((hits[2], self._item_at[hits[1]], hits[0]))
        ]
        item = self._item_at[start]

        # Insertions and deletions shift the offset slightly; a large jump indicates another copy.
        passage_ids = np.cumsum(np.diff(offset, prepend=offset[:1]) >= width)
        for first, count in zip(*find_equal_runs(text, item, passage_ids)):
            group = slice(first, first + count)
            item_pos = ranges(start[group], width[group])
            text_pos = item_pos + np.repeat(offset[group], width[group])
            text_pos, unique_idx = np.unique(text_pos, return_index=True)
            yield int(text[first]), int(item[first]), text_pos, item_pos[unique_idx]


def slot_consistency(old: Sequence[int], new: Sequence[int]) -> float:
    """Return the fraction of slots that follow a one-to-one mapping of the most frequent pairs."""
    n_consistent, used_old, used_new = 0, set(), set()
    for (old_value, new_value), count in Counter(zip(old, new)).most_common():
        if old_value not in used_old and new_value not in used_new:
            used_old.add(old_value)
            used_new.add(new_value)
            n_consistent += count
    return n_consistent / len(old) if old else 1.0
