"""Sampled piece encodings of texts, without replacement, and exact decoding.

A text can be cut into pieces of a fixed vocabulary in many ways. All of them form a lattice whose
arcs carry the probability of a piece given what is still to be read. Adding Gumbel noise to the
log-probability of every segmentation and taking the highest sums samples segmentations without
replacement. The sums need not be listed: the best one below a lattice node has a known
distribution, so it is drawn for the node itself and serves as an exact bound for a best-first
(A*) search, which expands a branch only when its turn has come.

Piece probabilities follow the pieces' rank in the vocabulary; nothing is trained.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowforest.llm.text import PART_CHARS, parts
from flowforest.llm.vocabulary import SPACE_MARK, PieceVocabulary
from flowforest.llm.words import mix

#: Pieces never cross the borders of these chunks.
CHUNK = re.compile(r" {0,16}(?:\w{1,40}|[^\w \n]{1,40})| {1,40}|\n")
#: Rare chunks fill a larger cache without being met again. Up to half of it is kept for common ones.
CACHED_CHUNKS = 60_000
#: Chunks added to the lattice at once.
ADDED_CHUNKS = 10_000
#: Branches below nodes this unlikely (log-probability) cannot be among the first few samples.
NEGLIGIBLE = -40.0
#: Bits that hold any character.
CODE_BITS = 21
STEP, ARC = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Lattice:
    """Nodes and arcs of the chunks seen so far, in flat arrays.

    An arc leads to its ``target`` node (-1: end of the chunk), emits a ``token`` and has the
    log-probability ``chance`` among the arcs of its node, given all ways to finish the chunk.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        self.bytes_ = vocabulary.bytes_
        total = sum(1 / (rank + 10) for rank in range(len(vocabulary.pieces)))
        codes = [code_points(piece) for piece in vocabulary.pieces]
        lengths = np.array([len(code) for code in codes])
        # The last entry is a character outside the vocabulary.
        self.tokens = np.array([*vocabulary.pieces.values(), -1])
        self.weights = np.append(1 / (np.arange(len(codes)) + 10) / total, 1 / vocabulary.size)
        spelled = np.zeros((len(codes), lengths.max()), np.int64)
        for row, code in enumerate(codes):
            spelled[row, : len(code)] = code
        # For each length, all beginnings of pieces in order, as the number of the beginning one shorter and a
        # character; the piece that ends there (-1: none), and whether longer pieces begin so.
        self.beginnings = []
        number = np.zeros(len(codes), np.int64)
        for length in range(1, lengths.max() + 1):
            longer = np.flatnonzero(lengths >= length)
            known, number[longer] = np.unique((number[longer] << CODE_BITS) + spelled[longer, length - 1], return_inverse=True)
            whole, piece = np.flatnonzero(lengths == length), np.full(len(known), -1)
            piece[number[whole]] = whole
            onward = np.zeros(len(known), bool)
            onward[number[lengths > length]] = True
            self.beginnings.append((known, piece, onward))
        self.clear()

    def clear(self) -> None:
        self.starts: dict[str, int] = {}
        self.first, self.count = array("q"), array("q")
        self.target, self.token, self.chance = array("q"), array("i"), array("d")
        self.met: Counter[str] = Counter()  # batches of texts that hold a chunk
        self.common: tuple[dict[str, int], int, int] | None = None

    def trim(self) -> None:
        """Forget rare chunks. Those common when this is first called come first in all arrays and stay."""
        if self.common is None:
            common = [chunk for chunk, batches in self.met.most_common(CACHED_CHUNKS // 2) if batches > 1]
            self.clear()
            self.extend(common)
            self.common = self.starts, len(self.first), len(self.target)
        starts, nodes, arcs = self.common
        self.starts = starts.copy()
        self.first, self.count = self.first[:nodes], self.count[:nodes]
        self.target, self.token, self.chance = self.target[:arcs], self.token[:arcs], self.chance[:arcs]

    def nodes(self, chunks: list[str]) -> np.ndarray:
        """First node of every chunk."""
        different = set(chunks)
        if self.common is None:
            self.met.update(different)
        self.extend(list(different.difference(self.starts)))
        return np.fromiter(map(self.starts.__getitem__, chunks), np.int64, len(chunks))

    def extend(self, new: list[str]) -> None:
        for begin in range(0, len(new), ADDED_CHUNKS):
            self.add(new[begin : begin + ADDED_CHUNKS])

    def arcs(self, codes: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces that begin at each character: how many, and the lengths and numbers of all in text order.

        ``rest`` tells how many characters each chunk still has. A character that is no piece
        has an arc of its own, after the others.
        """
        source, number = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        count, single = np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
        found = []
        for length, (known, ending, onward) in enumerate(self.beginnings, 1):
            wanted = (number << CODE_BITS) + codes[source + (length - 1)]
            place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            begun = np.flatnonzero(known[place] == wanted)  # no piece begins like the others
            source, number = source[begun], place[begun]
            piece = ending[number]
            hit = np.flatnonzero(piece >= 0)
            found.append((length, source[hit], piece[hit]))
            count[source[hit]] += 1
            if length == 1:
                single[source[hit]] = True
            more = np.flatnonzero(onward[number] & (rest[source] > length))
            source, number = source[more], number[more]
        other = np.flatnonzero(~single)
        found.append((1, other, np.full(len(other), -1)))
        count[other] += 1
        free = np.cumsum(count) - count
        lengths, pieces = np.empty(count.sum(), np.int64), np.empty(count.sum(), np.int64)
        for length, at, piece in found:
            place = free[at]
            lengths[place], pieces[place] = length, piece
            free[at] = place + 1
        return count, lengths, pieces

    def add(self, chunks: list[str]) -> None:
        """Add the nodes and arcs of new chunks, all at once."""
        text = "".join(chunks)
        codes = code_points(text.replace(SPACE_MARK, "\0").replace(" ", SPACE_MARK)).astype(np.int64)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        ends = np.cumsum(lengths)
        rest = np.repeat(ends, lengths) - np.arange(len(codes))
        counts, length, piece = self.arcs(codes, rest)
        source = np.repeat(np.arange(len(codes)), counts)
        token, weight, left = self.tokens[piece], self.weights[piece], rest[source]
        last = length == left
        target = np.where(last, len(codes), source + length)

        # Summed probability of all ways to finish from each node, from the chunks' ends backwards.
        after = np.ones(len(codes) + 1)
        left = left.astype(np.uint8)  # chunks are short, and small numbers are sorted faster
        order = np.argsort(left, kind="stable")
        for arcs in np.split(order, np.flatnonzero(np.diff(left[order])) + 1):
            nodes = source[arcs]  # in order, as all arcs are
            firsts = np.flatnonzero(np.diff(nodes, prepend=-1))
            after[nodes[firsts]] = np.add.reduceat(weight[arcs] * after[target[arcs]], firsts)
        chance = np.log(weight * after[target] / after[source])

        begin, base = len(self.first), len(self.target)
        self.first.frombytes((base + np.cumsum(counts) - counts).astype(np.int64).tobytes())
        self.count.frombytes(counts.tobytes())
        self.target.frombytes(np.where(last, -1, begin + target).astype(np.int64).tobytes())
        self.token.frombytes(token.astype(np.int32).tobytes())
        self.chance.frombytes(chance.tobytes())
        for arc in np.flatnonzero(token < 0).tolist():
            self.spell(base + arc, text[source[arc]].encode())
        self.starts.update(zip(chunks, (begin + ends - lengths).tolist(), strict=True))

    def spell(self, arc: int, code: bytes) -> None:
        """Let an arc read a character outside the vocabulary, with a node for each further byte."""
        self.token[arc] = self.bytes_[code[0]]
        for byte in code[1:]:
            onward, self.target[arc] = self.target[arc], len(self.first)
            arc = len(self.target)
            self.first.append(arc)
            self.count.append(1)
            self.target.append(onward)
            self.token.append(self.bytes_[byte])
            self.chance.append(0.0)

    def options(self, nodes: np.ndarray, seeds: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, ...]:
        """All arcs of some nodes with their perturbed log-probabilities, and where each node's begin.

        The noise follows from the seed and the step alone, so a draw can be looked at again.
        """
        first, count = np.frombuffer(self.first, np.int64), np.frombuffer(self.count, np.int64)
        several = count[nodes]
        begin = np.cumsum(several) - several
        owner = np.repeat(np.arange(len(nodes)), several)
        number = np.arange(len(owner))
        arcs = number + (first[nodes] - begin)[owner]
        # Within a node, each arc's key is one ARC above the one before.
        noise = mix((seeds + STEP * steps - begin.astype(np.uint64) * ARC)[owner] + number.astype(np.uint64) * ARC)
        uniform = ((noise >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)
        value = np.frombuffer(self.chance, np.float64)[arcs] - np.log(-np.log(uniform))
        return begin, owner, arcs, value

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Draw a way to the end of its chunk from every node (-1: none), all at once.

        Returns the tokens drawn in text order: ``place`` of the start node, ``step``, ``arc``.
        """
        first, count = np.frombuffer(self.first, np.int64), np.frombuffer(self.count, np.int64)
        target = np.frombuffer(self.target, np.int64)
        place = np.flatnonzero(nodes >= 0)
        at, step = nodes[place], 0
        steps, taken = np.zeros(len(nodes), np.int64), []
        while len(at):
            winners = first[at]  # the only arc of most nodes; the others draw theirs
            choice = np.flatnonzero(count[at] > 1)
            if len(choice):
                begin, owner, arcs, value = self.options(at[choice], seeds[place[choice]], np.array([step], np.uint64))
                winner = np.flatnonzero(value == np.maximum.reduceat(value, begin)[owner])
                if len(winner) > len(choice):  # equal values: the first arc wins
                    winner = winner[np.unique(owner[winner], return_index=True)[1]]
                winners[choice] = arcs[winner]
            taken.append((place, winners))
            at, step = target[winners], step + 1
            steps[place] = step
            onward = np.flatnonzero(at >= 0)
            place, at = place[onward], at[onward]
        begin = np.cumsum(steps) - steps
        arc = np.empty(steps.sum(), np.int64)
        for step, (place, winners) in enumerate(taken):
            arc[begin[place] + step] = winners
        place = np.repeat(np.arange(len(nodes)), steps)
        return place, np.arange(len(arc)) - begin[place], arc


class Sampler:
    """Draws ``samples`` distinct segmentations of each text."""

    def __init__(self, lattice: Lattice, samples: int):
        self.lattice, self.samples = lattice, samples

    def encode(self, texts: list[str], seeds: np.ndarray) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text, (tokens, log-probability, log inclusion probability) of its samples."""
        if len(self.lattice.starts) > CACHED_CHUNKS:
            self.lattice.trim()
        chunks = [CHUNK.findall(text) for text in texts]
        borders = np.cumsum([0, *map(len, chunks)])
        nodes = self.lattice.nodes([*chain.from_iterable(chunks)])
        chance = np.frombuffer(self.lattice.chance, np.float64)
        target = np.frombuffer(self.lattice.target, np.int64)
        token = np.frombuffer(self.lattice.token, np.int32)
        within = np.arange(len(nodes), dtype=np.uint64)
        within -= np.repeat(borders[:-1], np.diff(borders)).astype(np.uint64)

        found: list[list] = [[] for _ in texts]
        # Open branches of each text: (-bound, tie-breaker, sample it leaves, tokens kept, next arc, log-probability).
        roots = (mix(seeds) >> np.uint64(12)).astype(float)
        agenda = [[(math.log(-math.log((root + 0.5) / (1 << 52))), (-1, 0), 0, 0, -1, 0.0)] for root in roots]
        for draw in range(self.samples):
            begun = [heapq.heappop(branches) if branches else None for branches in agenda]
            prefixes = []
            todo = np.full(len(nodes), -1)
            for text, branch in enumerate(begun):
                places = arcs = np.zeros(0, int)
                if branch is not None:
                    _, _, sample, kept, other, _ = branch
                    start = borders[text]
                    if other >= 0:
                        places, arcs = found[text][sample][0][: kept + 1], np.append(found[text][sample][1][:kept], other)
                        start = places[-1] + 1
                        todo[places[-1]] = target[other]
                    todo[start : borders[text + 1]] = nodes[start : borders[text + 1]]
                prefixes.append((places, arcs))
            keys = mix(np.repeat(seeds + ARC * np.array([draw + 1], np.uint64), np.diff(borders)) + within * STEP)
            place, step, arc = self.lattice.walk(todo, keys)
            edges = np.searchsorted(place, borders)
            logs = np.concatenate([[0.0], np.cumsum(chance[arc])])
            known = np.array([0.0 if branch is None else branch[5] for branch in begun])
            bounds = np.array([0.0 if branch is None else -branch[0] for branch in begun])
            for text, (places, arcs) in enumerate(prefixes):
                if begun[text] is not None:
                    new = slice(edges[text], edges[text + 1])
                    total = known[text] + logs[edges[text + 1]] - logs[edges[text]]
                    found[text].append(
                        (np.concatenate([places, place[new]]), np.concatenate([arcs, arc[new]]), total)
                    )

            # Branches leave at the arcs not taken; only those near the start of a text can matter.
            last = np.searchsorted(-logs[:-1], known - logs[edges[:-1]] - NEGLIGIBLE)
            width = np.clip(last, edges[:-1], edges[1:]) - edges[:-1]
            text_of = np.repeat(np.arange(len(texts)), width)
            near = np.arange(len(text_of)) + (edges[:-1] - np.cumsum(width) + width)[text_of]
            before = logs[near] - logs[edges[text_of]] + known[text_of]
            at = np.where(step[near] == 0, todo[place[near]], target[arc[near - 1]])
            begin, owner, other, value = self.lattice.options(at, keys[place[near]], step[near].astype(np.uint64))
            best = np.maximum.reduceat(value, begin)[owner] if len(near) else value
            left = np.flatnonzero(other != arc[near][owner])
            owner, other, value, best = owner[left], other[left], value[left], best[left]
            text_of, reached = text_of[owner], before[owner]
            bound = conditional(bounds[text_of], reached + value, reached + best)
            order = np.lexsort((-bound, text_of.astype(np.min_scalar_type(len(texts)))))  # small numbers are sorted faster
            rank = np.arange(len(order)) - np.searchsorted(text_of[order], text_of[order])
            for number in order[rank <= self.samples]:
                text = text_of[number]
                kept = len(prefixes[text][0]) + int(near[owner[number]] - edges[text])
                after = reached[number] + chance[other[number]]
                tie = (draw, int(number))
                heapq.heappush(agenda[text], (-bound[number], tie, len(found[text]) - 1, kept, int(other[number]), after))
        out = []
        for samples, branches in zip(found, agenda, strict=True):
            threshold = -branches[0][0] if branches else -math.inf
            out.append([(token[arcs], total, log_inclusion(total - threshold)) for _, arcs, total in samples])
        return out


#: The lattice of this Python worker and the vocabulary it was built for.
LATTICE: list[tuple[PieceVocabulary, Lattice]] = []


def shared_lattice(vocabulary: PieceVocabulary) -> Lattice:
    """The worker's lattice; it serves all tasks that the worker runs."""
    if not LATTICE or LATTICE[0][0] != vocabulary:
        LATTICE[:] = [(vocabulary, Lattice(vocabulary))]
    return LATTICE[0][1]


def conditional(highest: np.ndarray, value: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Perturbed values of branches, given that the best among their siblings is ``highest``."""
    gap = highest - value + np.log1p(-np.exp(np.minimum(value - best, -1e-15)))
    return highest - np.maximum(0.0, gap) - np.log1p(np.exp(-np.abs(gap)))


def log_inclusion(above: float) -> float:
    """Log of the chance that a segmentation this far above the threshold is sampled."""
    if above < -30:
        return above
    return math.log(-math.expm1(-math.exp(min(above, 30.0))))


def as_arrow(rows: list[list | None]) -> pa.Array:
    """Samples of each row as an Arrow column, without a Python object for every token."""
    samples = [sample for row in rows for sample in row or ()]
    tokens, chances, inclusions = zip(*samples, strict=True) if samples else ((), (), ())
    ends = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
    flat = np.concatenate([np.zeros(0, np.int32), *tokens]).astype(np.int32, copy=False)
    fields = [pa.ListArray.from_arrays(ends, flat), pa.array(chances, pa.float64()), pa.array(inclusions, pa.float64())]
    structs = pa.StructArray.from_arrays(fields, ["tokens", "log_probability", "log_inclusion"])
    ends = np.cumsum([0, *(len(row or ()) for row in rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), structs, mask=pa.array([row is None for row in rows], pa.bool_()))


def encode(text: Column, key: Column, vocabulary: PieceVocabulary, samples: int = 2) -> Column:
    """Array of sampled segmentations (``tokens``, ``log_probability``, ``log_inclusion``).

    Samples of a text are distinct; a text with fewer segmentations than ``samples`` gets them
    all, an empty one gets one without tokens, and a null text has a null result. The same row
    key and text always give the same samples. Of texts beyond a million characters, later
    parts are drawn anew for each sample. ``log_inclusion`` covers all parts, so the probability
    over the inclusion probability weights samples without bias for texts of any length.
    """
    kind = "array<struct<tokens: array<int>, log_probability: double, log_inclusion: double>>"

    @F.arrow_udf(kind)
    def sample(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lattice = shared_lattice(vocabulary)
        sampler, single = Sampler(lattice, samples), Sampler(lattice, 1)
        for texts, keys in batches:
            held: list[tuple[str | None, int]] = []
            chars = 0
            for text, key in zip(texts, keys, strict=True):
                held.append((text.as_py(), key.as_py()))
                chars += len(held[-1][0] or "")
                if chars > PART_CHARS // 4:
                    yield as_arrow(finish(sampler, single, held))
                    held, chars = [], 0
            yield as_arrow(finish(sampler, single, held) if held else [])
        lattice.clear()  # other tasks of this worker need the memory

    def finish(sampler: Sampler, single: Sampler, held: list[tuple[str | None, int]]) -> list[list | None]:
        seeds = np.array([key for _, key in held], np.int64).view(np.uint64)
        cut = [[*parts(" " + text)] if text else [""] for text, _ in held]
        out: list[list | None] = []
        drawn = sampler.encode([first for first, *_ in cut], seeds)
        for (text, _), (_, *later), seed, found in zip(held, cut, seeds, drawn, strict=True):
            done = []
            for number, (tokens, chance, inclusion) in enumerate(found):
                for part in later:
                    seed = mix(np.array([seed + np.uint64(number)]))[0]
                    ((more, extra, _),) = single.encode([part], np.array([seed]))[0]
                    # A drawn part is included with its own probability, given the parts before.
                    tokens, chance, inclusion = np.concatenate([tokens, more]), chance + extra, inclusion + extra
                done.append((tokens, chance, inclusion))
            out.append(done if text is not None else None)
        return out

    return sample(text, key)


def decode(tokens: Column, vocabulary: PieceVocabulary) -> Column:
    """The text that ``encode`` turned into these tokens."""
    spelled = [b""] * vocabulary.size
    for piece, token in vocabulary.pieces.items():
        spelled[token] = piece.replace(SPACE_MARK, " ").encode()
    for byte, token in enumerate(vocabulary.bytes_):
        spelled[token] = bytes([byte])

    @F.arrow_udf("string")
    def join(rows: pa.Array) -> pa.Array:
        # Taking all pieces at once leaves their bytes end to end; texts are cut from that buffer.
        pieces = pa.array(spelled, pa.large_binary()).take(rows.flatten())
        _, borders, text = pieces.buffers()
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(rows), 0).to_pylist()])
        borders = np.frombuffer(borders, np.int64)[ends] if len(pieces) else np.zeros(len(ends), np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(borders), text])
        unmarked = pc.utf8_slice_codeunits(texts.cast(pa.large_string()), 1).cast(pa.string())
        return pc.if_else(rows.is_valid(), unmarked, None)

    return join(tokens)
