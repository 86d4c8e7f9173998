"""Main text of web pages, found by a recurrent labeller of text blocks.

Every block is described by the elements around it and by its words, both
hashed into tables of learnt vectors, and by a few measures of its text.  A
bidirectional LSTM reads the blocks of a page in order, so each one is judged in
the light of the whole page, and the blocks judged to be main text are joined.

The network is plain numpy.  ``python -m reviewsift.llm.page_text`` trains it on
made-up pages (see ``page_samples``) and writes the weights that jobs use.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from importlib.resources import files
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reviewsift.llm.page_blocks import Block, blocks
from reviewsift.session import ship_package

WEIGHTS = "page_text_weights.npz"
PATH_SLOTS, WORD_SLOTS = 1024, 2048
PATH_SIZE, WORD_SIZE, HIDDEN = 16, 12, 20
BATCH_BLOCKS = 20_000
MEASURES = 9

Weights = dict[str, np.ndarray]


class Sequence:
    """The blocks of one page as numbers."""

    def __init__(self, page: list[Block]) -> None:
        slots = lambda names, size: [zlib.crc32(name.encode()) % size for name in names]
        self.path = [slots([*sorted(block.path), "=" + block.tag], PATH_SLOTS) for block in page]
        self.words, measures = [], []
        for k, block in enumerate(page):
            words = block.text.lower().split(" ")
            self.words.append(slots(words, WORD_SLOTS))
            text, size = block.text, len(block.text)
            stops = sum(word[-1] in ".,;:!?…" for word in words)
            measures.append(
                (
                    np.log1p(size) / 5, np.log1p(len(words)) / 4, block.linked / size, stops / len(words), text[-1] in ".!?…\"”»",
                    text[0].isupper(), k / len(page), np.log1p(len(page)) / 4, any(char.isdigit() for char in text[:40]),
                )
            )
        self.measures = np.array(measures, dtype=np.float32).reshape(-1, MEASURES)

    def __len__(self) -> int:
        return len(self.path)


def new_weights(seed: int = 1) -> Weights:
    rng = np.random.default_rng(seed)
    size = PATH_SIZE + WORD_SIZE + MEASURES
    draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    weights = {"path": draw(PATH_SLOTS, PATH_SIZE, scale=0.1), "word": draw(WORD_SLOTS, WORD_SIZE, scale=0.02)}
    for way in ("on", "back"):
        weights[f"{way}_in"] = draw(size, 4 * HIDDEN, scale=size**-0.5)
        weights[f"{way}_own"] = draw(HIDDEN, 4 * HIDDEN, scale=HIDDEN**-0.5)
        weights[f"{way}_bias"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)
    weights["out"] = draw(2 * HIDDEN + size, scale=0.1)
    weights["out_bias"] = np.zeros(1, dtype=np.float32)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Pass:
    """One run of the network over a batch of pages, kept for learning from it."""

    def __init__(self, weights: Weights, pages: list[Sequence]) -> None:
        self.weights = weights
        lengths = np.array([len(page) for page in pages])
        self.there = np.arange(lengths.max())[:, None] < lengths
        # Blocks of all pages one after another, and where each stands in (step, page).
        self.place = (np.concatenate([np.arange(n) for n in lengths]), np.repeat(np.arange(len(pages)), lengths))
        self.slots, self.counts = {}, {}
        parts = []
        for name in ("path", "word"):
            lists = [slots for page in pages for slots in (page.path if name == "path" else page.words)]
            self.counts[name] = np.array([len(slots) for slots in lists])
            self.slots[name] = np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=int(self.counts[name].sum()))
            starts = np.cumsum(self.counts[name]) - self.counts[name]
            total = np.add.reduceat(weights[name][self.slots[name]], starts)
            parts.append(total if name == "path" else total / self.counts[name][:, None])
        self.inputs = np.zeros((*self.there.shape, PATH_SIZE + WORD_SIZE + MEASURES), dtype=np.float32)
        self.inputs[self.place] = np.concatenate([*parts, np.concatenate([page.measures for page in pages])], axis=1)
        self.states = {way: self._read(way) for way in ("on", "back")}
        self.features = np.concatenate([self.states["on"][0], self.states["back"][0], self.inputs], axis=2)
        self.score = _sigmoid(self.features @ weights["out"] + weights["out_bias"])

    def _steps(self, way: str) -> range:
        return range(len(self.there)) if way == "on" else range(len(self.there) - 1, -1, -1)

    def _read(self, way: str) -> tuple[np.ndarray, ...]:
        """Outputs, cells and gates of every step in one direction."""
        driven = self.inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        own = self.weights[f"{way}_own"]
        outputs, cells = (np.zeros((*self.there.shape, HIDDEN), dtype=np.float32) for _ in range(2))
        output = cell = np.zeros((self.there.shape[1], HIDDEN), dtype=np.float32)
        for k in self._steps(way):
            gates = driven[k]
            gates += output @ own
            gates[:, : 3 * HIDDEN] = _sigmoid(gates[:, : 3 * HIDDEN])
            gates[:, 3 * HIDDEN :] = np.tanh(gates[:, 3 * HIDDEN :])
            take, keep, show, new = np.split(gates, 4, axis=1)
            cell = (keep * cell + take * new) * self.there[k][:, None]
            output = show * np.tanh(cell)
            outputs[k], cells[k] = output, cell
        return outputs, cells, driven

    def gradients(self, labels: np.ndarray) -> Weights:
        """Gradients of the mean cross entropy; ``labels`` follow the blocks in order."""
        error = np.zeros(self.there.shape, dtype=np.float32)
        error[self.place] = (self.score[self.place] - labels) / len(labels)
        found = {"out": np.tensordot(error, self.features, 2), "out_bias": error.sum(keepdims=True)[0]}
        back = error[:, :, None] * self.weights["out"]
        inputs = back[:, :, 2 * HIDDEN :].copy()
        for number, way in enumerate(("on", "back")):
            outputs, cells, gates = self.states[way]
            steps = list(self._steps(way))
            from_gates = np.zeros_like(gates)
            output_error = cell_error = np.zeros((self.there.shape[1], HIDDEN), dtype=np.float32)
            for at in range(len(steps) - 1, -1, -1):
                k = steps[at]
                take, keep, show, new = np.split(gates[k], 4, axis=1)
                before = cells[steps[at - 1]] if at else np.zeros_like(cells[0])
                bent = np.tanh(cells[k])
                output_error = output_error + back[k, :, number * HIDDEN : (number + 1) * HIDDEN]
                cell_error = (cell_error + output_error * show * (1 - bent**2)) * self.there[k][:, None]
                from_gates[k] = np.concatenate(
                    [cell_error * new * take * (1 - take), cell_error * before * keep * (1 - keep), output_error * bent * show * (1 - show), cell_error * take * (1 - new**2)], axis=1
                )
                output_error, cell_error = from_gates[k] @ self.weights[f"{way}_own"].T, cell_error * keep
            earlier = np.zeros_like(outputs)
            earlier[steps[1:]] = outputs[steps[:-1]]
            found[f"{way}_in"] = np.tensordot(self.inputs, from_gates, ((0, 1), (0, 1)))
            found[f"{way}_own"] = np.tensordot(earlier, from_gates, ((0, 1), (0, 1)))
            found[f"{way}_bias"] = from_gates.sum((0, 1))
            inputs += from_gates @ self.weights[f"{way}_in"].T
        for name, columns in (("path", slice(0, PATH_SIZE)), ("word", slice(PATH_SIZE, PATH_SIZE + WORD_SIZE))):
            per_block = inputs[self.place][:, columns]
            per_block = per_block if name == "path" else per_block / self.counts[name][:, None]
            found[name] = np.zeros_like(self.weights[name])
            np.add.at(found[name], self.slots[name], np.repeat(per_block, self.counts[name], axis=0))
        return found


def train(pages: list[Sequence], labels: list[np.ndarray], epochs: int = 10, batch: int = 64, rate: float = 0.01) -> Weights:
    """Fit the network with Adam on labelled pages; the result depends on nothing else."""
    weights, rng = new_weights(), np.random.default_rng(2)
    mean, square = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    order, step = np.argsort([len(page) for page in pages], kind="stable"), 0
    batches = [order[k : k + batch] for k in range(0, len(order), batch)]
    for epoch in range(epochs):
        for k in rng.permutation(len(batches)):
            step += 1
            found = Pass(weights, [pages[i] for i in batches[k]]).gradients(np.concatenate([labels[i] for i in batches[k]]))
            for name, gradient in found.items():
                mean[name] += 0.1 * (gradient - mean[name])
                square[name] += 0.001 * (gradient**2 - square[name])
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                weights[name] = weights[name] - np.float32(rate * (1 - epoch / epochs)) * change.astype(np.float32)
    return weights


def sample_pages(seeds: range) -> tuple[list[Sequence], list[np.ndarray]]:
    """Made-up pages and, per block, whether it is main text."""
    from reviewsift.llm.page_samples import PageSample

    pages, labels = [], []
    for sample in map(PageSample, seeds):
        found, main = blocks(sample.html), set(sample.main)
        pages.append(Sequence(found))
        labels.append(np.array([block.text in main for block in found], dtype=np.float32))
    return pages, labels


def main_blocks(weights: Weights, pages: list[Sequence]) -> list[np.ndarray]:
    """Which blocks of every page are main text."""
    found = [np.zeros(0, dtype=bool)] * len(pages)
    order, at = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: -len(pages[k])), 0
    while at < len(order):
        here = order[at : at + max(1, BATCH_BLOCKS // len(pages[order[at]]))]
        run = Pass(weights, [pages[k] for k in here])
        ends = np.cumsum([len(pages[k]) for k in here])
        for k, kept in zip(here, np.split(run.score[run.place] > 0.5, ends[:-1])):
            found[k] = kept
        at += len(here)
    return found


def load_weights(data: bytes) -> Weights:
    with np.load(io.BytesIO(data)) as held:
        return {name: held[name].astype(np.float32) for name in held.files}


def _page_groups(pages: pa.Array) -> Iterator[list[list[Block]]]:
    """The blocks of the pages, some at a time so that few are held at once."""
    group, size = [], 0
    for page in pages:
        group.append(blocks(page.as_py() or ""))
        size += len(group[-1])
        if size >= BATCH_BLOCKS:
            yield group
            group, size = [], 0
    yield group


def main_text(spark: SparkSession, page: Column) -> Column:
    """The main text of an HTML page: its article without all that stands around it.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order.  Null and empty
    pages and those without main text give an empty text.
    """
    ship_package(spark)
    held = spark.sparkContext.broadcast(files(__package__).joinpath(WEIGHTS).read_bytes())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        weights = load_weights(held.value)
        texts = []
        for group in _page_groups(pages):
            for page, kept in zip(group, main_blocks(weights, list(map(Sequence, group)))):
                texts.append(" ".join(block.text for block, main in zip(page, kept) if main))
        return pa.array(texts, pa.string())

    return extract(page)


if __name__ == "__main__":
    trained = train(*sample_pages(range(6000)))
    np.savez_compressed(str(files("reviewsift.llm").joinpath(WEIGHTS)), **{name: value.astype(np.float16) for name, value in trained.items()})
