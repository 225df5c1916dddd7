"""Toxic spans and document scores from a linear-chain conditional random field.

Labels are given per document, so token labels are derived first: in a toxic
document, a word is labelled toxic if it, or its beginning, occurs in toxic
documents far more often than chance would have it. A two-tag chain is then
trained on these tokens. For a text, forward-backward gives each word's
probability of being toxic; runs of likely words are the offending spans, and
their summed probability, calibrated on the training documents, is the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.textwords import LETTERS, TextHashes, find_words, text_blocks
from contrail.llm.work import free_name

FEATURE_BITS = 19
PREFIXES = (4, 5)
CHAIN_WORDS = 64
# Labelled documents the model is fitted on, at most, and bytes of text of each label.
TOXIC_SAMPLE, CLEAN_SAMPLE, SAMPLE_BYTES = 1_500, 3_000, 12_000_000
MODEL_SCHEMA = "weights binary, bias double, moves array<double>, slope double, level double"
# Least evidence that a feature marks toxic documents: the log-likelihood gain of its counts.
LEAST_EVIDENCE = 10.0
SCORE_SCHEMA = "doc_id long, score double, spans array<struct<start:int,end:int>>"


@dataclass
class Words:
    """Words of a block of texts with their feature numbers."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


@dataclass
class ToxicityModel:
    """Weights of the field; all scores are of the toxic tag against the clean one."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << FEATURE_BITS))
    bias: float = -4.0
    # Log weights of the tag pairs clean-toxic, toxic-clean and toxic-toxic; clean-clean has 0.
    moves: np.ndarray = field(default_factory=lambda: np.zeros(3))
    slope: float = 2.0
    level: float = 0.0

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.level + self.slope * np.log(evidence + 0.05))))


def word_features(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The word and its first bytes, hashed."""
    starts, ends, rows = find_words(data, offsets, LETTERS)
    hashes = TextHashes(data)
    found = [hashes.of(starts, ends)] + [hashes.of(starts, np.minimum(ends, starts + n)) + np.uint64(n) for n in PREFIXES]
    numbers = np.stack(found, 1) >> np.uint64(64 - FEATURE_BITS)
    return Words(rows, starts, ends, numbers.astype(np.int32))


def chain_grid(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each word in a grid of ``CHAIN_WORDS`` steps, and which chains continue the one before.

    A document's words are laid out as chains of consecutive words.
    """
    if not len(rows):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    within = np.arange(len(rows)) - np.repeat(first, np.diff(np.r_[first, len(rows)]))
    begins = within % CHAIN_WORDS == 0
    continues = within[begins] > 0
    return (within % CHAIN_WORDS) * len(continues) + np.cumsum(begins) - 1, continues


def messages(odds: np.ndarray, rows: np.ndarray, enter: float, leave: float, stay: float) -> np.ndarray:
    """For each word, the odds of the toxic tag given the words of its text up to it.

    All chains take their steps at once. Those whose message from the chain
    before turns out different are then repeated, until none changes.
    """
    cells, continues = chain_grid(rows)
    grid = np.ones((CHAIN_WORDS, len(continues)))
    grid.reshape(-1)[cells] = odds
    found = np.empty_like(grid)
    # Until more is known, the word before a chain counts as clean.
    entering = np.where(continues, enter, 1.0)
    chains = np.arange(len(continues))
    while len(chains):
        ahead = grid[:, chains]
        ahead[0] *= entering[chains]
        for t in range(1, CHAIN_WORDS):
            ahead[t] *= (enter + stay * ahead[t - 1]) / (1 + leave * ahead[t - 1])
        found[:, chains] = ahead
        followed = np.r_[continues, False][chains + 1]
        chains, last = chains[followed] + 1, ahead[-1, followed]
        message = (enter + stay * last) / (1 + leave * last)
        changed = np.abs(message - entering[chains]) > 1e-10 * message
        chains = chains[changed]
        entering[chains] = message[changed]
    return found.reshape(-1)[cells]


def marginals(scores: np.ndarray, rows: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of the toxic tag, and the expected number of each tag pair.

    ``rows`` tells the text of each word. With two tags, forward and backward
    messages are one ratio each.
    """
    enter, leave, stay = np.exp(moves)
    odds = np.exp(np.clip(scores, -30, 30))
    ahead = messages(odds, rows, enter, leave, stay)
    # Read backwards, a text leaves the toxic tag where it entered it.
    behind = messages(odds[::-1], rows[::-1], leave, enter, stay)[::-1]
    joined = rows[1:] == rows[:-1]
    before, after = ahead[:-1][joined], behind[1:][joined]
    weights = np.stack([enter * after, leave * before, stay * before * after])
    return 1 - 1 / (1 + ahead * behind / odds), (weights / (1 + weights.sum(0))).sum(1)


def word_probabilities(model: ToxicityModel, words: Words) -> np.ndarray:
    return marginals(model.weights[words.features].sum(1) + model.bias, words.rows, model.moves)[0]


def evidence(rows: np.ndarray, probability: np.ndarray, n: int) -> np.ndarray:
    """Per text, the summed probability of its likelier words; faint ones do not add up."""
    return np.bincount(rows, np.maximum(probability - 0.1, 0), minlength=n)


def _text_groups(rows: np.ndarray, at_once: int = 1 << 17) -> Iterator[slice]:
    """Slices of about ``at_once`` words that keep texts whole, so that fitting needs little memory beside the words."""
    begin = 0
    while begin < len(rows):
        end = int(np.searchsorted(rows, rows[min(begin + at_once, len(rows)) - 1], "right"))
        yield slice(begin, end)
        begin = end


def _evidence_of_texts(model: ToxicityModel, words: Words, n: int) -> np.ndarray:
    """``evidence`` of ``n`` texts."""
    total = np.zeros(n)
    for group in _text_groups(words.rows):
        rows = words.rows[group]
        total += evidence(rows, word_probabilities(model, Words(rows, rows, rows, words.features[group])), n)
    return total


def _all_words(texts) -> Words:
    parts = []
    for row, data, offsets in text_blocks(texts):
        words = word_features(data, offsets)
        # Fitting needs no places in the text.
        words.rows = (words.rows + row).astype(np.int32)
        words.starts = words.ends = words.rows
        parts.append(words)
    rows, features = (np.concatenate([getattr(p, name) for p in parts]) for name in ("rows", "features"))
    return Words(rows, rows, rows, features)


def label_words(words: Words, toxic: np.ndarray) -> np.ndarray:
    """True for words of toxic documents with a feature that marks such documents."""
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for group in _text_groups(words.rows):
        for column in words.features[group].T:
            keys = np.unique((words.rows[group].astype(np.int64) << FEATURE_BITS) | column)
            for label in (0, 1):
                own = keys[toxic[keys >> FEATURE_BITS] == label]
                np.add.at(counts[label], own & ((1 << FEATURE_BITS) - 1), 1)
    clean_share = (counts[0] + 0.1) / max(1, (toxic == 0).sum())
    toxic_share = counts[1] / max(1, (toxic == 1).sum())
    gain = counts[1] * np.log(np.maximum(counts[1], 1e-9) / ((counts[0] + counts[1]) * toxic.mean() + 1e-9))
    marks = (gain >= LEAST_EVIDENCE) & (toxic_share > 10 * clean_share)
    return marks[words.features].any(1) & (toxic[words.rows] == 1)


def fit_toxicity(texts, toxic: np.ndarray, rounds: int = 30) -> ToxicityModel:
    """Fit the field on an Arrow column of texts and their 0/1 labels.

    Without texts of both labels the model knows nothing and scores all texts
    alike, below one half.
    """
    model = ToxicityModel()
    if len(set(toxic.tolist())) < 2:
        return model
    words = _all_words(texts)
    tags = label_words(words, toxic)
    # Clean documents carry no toxic tag; as many of them as toxic ones are enough for the chain.
    clean = np.flatnonzero(toxic == 0)[:max(50, int(toxic.sum()))]
    chosen = np.isin(words.rows, clean) | (toxic[words.rows] == 1)
    rows, features, wanted = words.rows[chosen], words.features[chosen], tags[chosen]
    joined = rows[1:] == rows[:-1]
    before, after = wanted[:-1][joined], wanted[1:][joined]
    seen_pairs = np.array([(~before & after).sum(), (before & ~after).sum(), (before & after).sum()], float)
    steps = np.full(1 << FEATURE_BITS, 1.0)
    move_steps, bias_step = np.ones(3), 1.0
    for _ in range(rounds):
        slope, pairs, missed = -0.01 * model.weights, np.zeros(3), 0.0
        for group in _text_groups(rows):
            used = features[group]
            found, expected = marginals(model.weights[used].sum(1) + model.bias, rows[group], model.moves)
            error = wanted[group] - found
            for column in used.T:
                slope += np.bincount(column, error, minlength=len(steps))
            pairs += expected
            missed += error.sum()
        steps += slope * slope
        model.weights += slope / np.sqrt(steps)
        bias_step += missed ** 2
        model.bias += missed / np.sqrt(bias_step)
        move = seen_pairs - pairs - 0.1 * model.moves
        move_steps += move * move
        model.moves += move / np.sqrt(move_steps)
    signal = np.log(_evidence_of_texts(model, words, len(toxic)) + 0.05)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(model.level + model.slope * signal)))
        spread = chance * (1 - chance) + 1e-6
        slopes = np.array([(toxic - chance).sum() - 0.01 * model.level,
                           ((toxic - chance) * signal).sum() - 0.01 * model.slope])
        bend = np.array([[spread.sum(), (spread * signal).sum()],
                         [(spread * signal).sum(), (spread * signal ** 2).sum()]]) + 0.01 * np.eye(2)
        change = np.clip(np.linalg.solve(bend, slopes), -1, 1)
        model.level, model.slope = model.level + change[0], max(0.1, model.slope + change[1])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit on at most ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE`` labelled documents, of ``SAMPLE_BYTES`` a label.

    They are picked by a hash of the id, the same in every run. One task fits
    the model on them and returns its weights. ``learn_from`` restricts them by
    a condition on ``doc_id``. An id with both labels counts as toxic; null
    labels and ids are left out.
    """
    known = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic"))
             .where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    if learn_from is not None:
        known = known.where(learn_from)
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for label, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    drawn = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    sample = (texts.join(picked[0].unionByName(picked[1]), "doc_id")
              .withColumn("bytes", F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(drawn))
              .where(F.col("bytes") <= SAMPLE_BYTES).select("doc_id", "text", "toxic"))

    def fit(table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        model = fit_toxicity(pa.concat_arrays(table["text"].chunks), table["toxic"].to_numpy())
        return pa.table({"weights": pa.array([model.weights.tobytes()], pa.binary()), "bias": [float(model.bias)],
                         "moves": [model.moves.tolist()], "slope": [float(model.slope)], "level": [float(model.level)]})

    fitted = sample.groupBy().applyInArrow(fit, MODEL_SCHEMA).first()
    if fitted is None:
        return ToxicityModel()
    return ToxicityModel(np.frombuffer(fitted.weights), fitted.bias, np.array(fitted.moves), fitted.slope, fitted.level)


def _spans(text: str, words: Words, at: np.ndarray, start: int) -> list[dict[str, int]]:
    """Character offsets of runs of consecutive likely words ``at``."""
    raw = text.encode()
    cuts = np.flatnonzero(np.diff(at) > 1) + 1
    return [{"start": len(raw[:words.starts[run[0]] - start].decode("utf-8", "ignore")),
             "end": len(raw[:words.ends[run[-1]] - start].decode("utf-8", "ignore"))} for run in np.split(at, cuts)]


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, spans`` for every row: a score from 0 to 1 and the offending character ranges.

    Empty and null texts get the score of a text without toxic words. Rows that
    repeat an id are scored each.
    """
    def score(batches: Iterable) -> Iterator:
        for batch in batches:
            texts, scores, spans = batch.column(1), [], []
            for row, data, offsets in text_blocks(texts):
                words, n = word_features(data, offsets), len(offsets) - 1
                chance = word_probabilities(model, words)
                scores.append(model.score(evidence(words.rows, chance, n)))
                found: list[list] = [[] for _ in range(n)]
                likely = np.flatnonzero(chance >= 0.5)
                for at in np.split(likely, np.flatnonzero(np.diff(words.rows[likely])) + 1):
                    if len(at):
                        own = int(words.rows[at[0]])
                        found[own] = _spans(texts[row + own].as_py(), words, at, int(offsets[own]))
                spans += found
            if scores:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(scores)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=["doc_id", "score", "spans"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(score, SCORE_SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; same columns."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for _, data, offsets in text_blocks(texts):
            words = word_features(data, offsets)
            chance = word_probabilities(model, words)
            scores.append(model.score(evidence(words.rows, chance, len(offsets) - 1)))
        return pa.array(np.concatenate(scores))

    mark = free_name(docs.columns, "toxicity")
    return docs.withColumn(mark, score(F.col(text_col))).where(F.col(mark) < threshold).drop(mark)
