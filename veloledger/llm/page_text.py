"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a sequence of text blocks. Each feature of a block (the elements and
class names above it, its length, its share of links) has a weight, and so has
each change between main text and the rest, as blocks of one kind stand
together. The weights are fitted to labelled pages by maximum likelihood; the
Viterbi algorithm finds a page's most probable labels.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from veloledger.llm.page_blocks import page_blocks
from veloledger.llm.page_layouts import labelled_page

#: Labelled pages that the default model is fitted to, at most.
TRAINING_PAGES = 1000
STEPS, RATE, DECAY = 120, 0.2, 2e-4


class Model(NamedTuple):
    """Scores in favour of main text by feature, and of each change of label (rest 0, main text 1)."""
    weights: dict[str, float]
    start: tuple[float, float]
    change: tuple[tuple[float, float], tuple[float, float]]


def _expected(scores: np.ndarray, start: np.ndarray, change: np.ndarray, real: np.ndarray):
    """Probabilities of labels and of neighbouring labels, by the forward-backward algorithm.

    ``scores`` are pages x blocks x labels; ``real`` tells blocks from padding.
    """
    pages, blocks, _ = scores.shape
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[:, 0] = start + scores[:, 0]
    for t in range(1, blocks):
        new = np.logaddexp(forward[:, t - 1, :1] + change[0], forward[:, t - 1, 1:] + change[1]) + scores[:, t]
        forward[:, t] = np.where(real[:, t, None], new, forward[:, t - 1])
    for t in range(blocks - 2, -1, -1):
        after = scores[:, t + 1] + backward[:, t + 1]
        new = np.logaddexp(after[:, :1] + change[:, 0], after[:, 1:] + change[:, 1])
        backward[:, t] = np.where(real[:, t + 1, None], new, backward[:, t + 1])
    total = np.logaddexp(*forward[:, -1].T)[:, None, None]
    labels = np.exp(forward + backward - total) * real[..., None]
    pairs = np.exp(forward[:, :-1, :, None] + change + (scores[:, 1:] + backward[:, 1:])[:, :, None, :]
                   - total[..., None]) * real[:, 1:, None, None]
    return labels, pairs


def fit(pages: Iterable[tuple[list[list[str]], list[bool]]]) -> Model:
    """The model that makes the labels of ``pages`` (features and label of each block) most probable."""
    pages = [(features, labels) for features, labels in pages if labels]
    if not pages:
        return Model({}, (0.0, 0.0), ((0.0, 0.0), (0.0, 0.0)))
    names = {f: i for i, f in enumerate(dict.fromkeys(f for features, _ in pages for block in features for f in block))}
    length = max(len(labels) for _, labels in pages)
    real, truth = np.zeros((len(pages), length), bool), np.zeros((len(pages), length), int)
    used, place = [], []
    for p, (features, labels) in enumerate(pages):
        real[p, :len(labels)], truth[p, :len(labels)] = True, labels
        for t, block in enumerate(features):
            used += [names[f] for f in block]
            place += [p * length + t] * len(block)
    used, place = np.array(used), np.array(place)
    goal = np.eye(2)[truth] * real[..., None]
    goal_pairs = np.einsum("pti,ptj->ij", goal[:, :-1], goal[:, 1:])
    values = np.zeros(len(names) + 6)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, start, change = values[:-6], values[-6:-4], values[-4:].reshape(2, 2)
        scores = np.zeros((len(pages), length, 2))
        scores[..., 1] = np.bincount(place, weights[used], real.size).reshape(real.shape)
        labels, pairs = _expected(scores, start, change, real)
        wrong = (goal - labels)
        slope = np.concatenate([np.bincount(used, wrong[..., 1].ravel()[place], len(names)), wrong[:, 0].sum(axis=0),
                                (goal_pairs - pairs.sum(axis=(0, 1))).ravel()]) / len(pages) - DECAY * values
        mean, square = .9 * mean + .1 * slope, .99 * square + .01 * slope ** 2
        values = values + RATE * mean / (1 - .9 ** step) / (np.sqrt(square / (1 - .99 ** step)) + 1e-8)
    return Model({name: float(values[i]) for name, i in names.items()}, tuple(values[-6:-4].tolist()),
                 tuple(map(tuple, values[-4:].reshape(2, 2).tolist())))


def main_blocks(model: Model, features: list[list[str]]) -> list[bool]:
    """The most probable labels of a page's blocks, by the Viterbi algorithm."""
    if not features:
        return []
    (stay_out, enter), (leave, stay_in) = model.change
    came, out, main = [], *model.start
    for i, block in enumerate(features):
        if i:
            from_main, still_main = out + stay_out < main + leave, out + enter < main + stay_in
            came.append((from_main, still_main))
            out, main = (main + leave if from_main else out + stay_out), (main + stay_in if still_main else out + enter)
        main += sum(model.weights.get(f, 0.0) for f in block)
    labels = [main > out]
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return labels[::-1]


def training_pages(seeds: Iterable[int]) -> Iterable[tuple[list[list[str]], list[bool]]]:
    """Features and labels of invented pages."""
    for seed in seeds:
        html, labelled = labelled_page(seed)
        blocks = page_blocks(html)
        if [text for text, _ in blocks] != [text for text, _ in labelled]:
            raise ValueError(f"the blocks of labelled page {seed} don't match its labels")
        yield [features for _, features in blocks], [is_main for _, is_main in labelled]


@lru_cache
def default_model() -> Model:
    """The model of :data:`TRAINING_PAGES` invented pages in all layouts."""
    return fit(training_pages(range(TRAINING_PAGES)))


def main_text(html: Column | str, model: Model | None = None) -> Column:
    """Column function: the main text of each page, its blocks parted by line feeds; never null."""
    model = model or default_model()

    @F.arrow_udf(StringType())
    def extract(pages: pa.Array) -> pa.Array:
        def text(page: str | None) -> str:
            blocks = page_blocks(page)
            labels = main_blocks(model, [features for _, features in blocks])
            return "\n".join(text for (text, _), is_main in zip(blocks, labels) if is_main)
        return pa.array([text(page.as_py()) for page in pages], pa.string())

    return extract(html)


def extract_pages(pages: DataFrame, html: str = "html", into: str = "text", model: Model | None = None) -> DataFrame:
    """``pages`` with their main text in the column ``into``; all rows and other columns stay.

    A null or empty page, and one without main text, has an empty text. Repeated
    pages have equal texts.
    """
    return pages.withColumn(into, main_text(html, model))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, its number of code points."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
