"""Toxicity scores from compression lengths.

Zstandard trains two dictionaries, one on ordinary text and one on those words of toxic texts that ordinary
texts have much less often.  A text is cut into windows of a few words.  Every window is compressed with the ordinary
dictionary alone and with both; what the toxic one saves tells how much of it the window holds.  How many windows save
how many bytes is turned into a probability by a logistic regression on the labelled documents, which thus sets the thresholds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.columns import free_name

WINDOW_WORDS = 8
#: Rows of each label that the model learns from, at most.
TOXIC_ROWS, ORDINARY_ROWS = 2000, 5000
#: Bytes of ordinary text in both dictionaries, and savings in bytes that are counted apart.
ORDINARY_BYTES, GAINS = 2048, 10
FALSE_ALARMS = 0.005
#: Lengths from which a string of a window counts as found in a dictionary.
MATCHES = (5, 7)
#: Bytes of a word's beginning, with the space before it, that may tell toxic texts from ordinary ones.
WIDTHS = range(6, 12)
#: Telling beginnings are in this share of toxic texts, and so many times as frequent there, by words and by texts.
LEAST_SHARE, MORE_WORDS, MORE_TEXTS = 0.03, 8, 4
#: Zstandard stores a window as it is if little can be saved.  Spaces around it, which always save something, prevent that.
_BEFORE, _AFTER = b" " * 25, b" " * 17
#: What a trained dictionary has before its content: the first offsets 1, 4 and 8.
_HEAD_END = b"\1\0\0\0\4\0\0\0\x08\0\0\0"


def windows(text: bytes) -> list[bytes]:
    """The whole text in runs of ``WINDOW_WORDS`` words, in lower case."""
    words = text.lower().split()
    return [_BEFORE + b" ".join(words[i : i + WINDOW_WORDS]) + _AFTER for i in range(0, len(words), WINDOW_WORDS)]


def _beginnings(word: bytes) -> list[bytes]:
    whole = b" %b " % word
    return [whole[:w] for w in WIDTHS if w <= len(whole)]


def _frequent(texts: list[bytes]) -> set[bytes]:
    """Beginnings of words in a share of ``LEAST_SHARE`` of the texts or more, found width by width."""
    out: set[bytes] = set()
    for width in WIDTHS:
        found: Counter[bytes] = Counter()
        for text in texts:
            whole = (b" %b " % w for w in set(text.split()) if len(w) + 2 >= width)
            found.update({s[:width] for s in whole if width == WIDTHS[0] or s[: width - 1] in out})
        out |= {s for s, count in found.items() if count >= max(5, LEAST_SHARE * len(texts))}
    return out


def _count(texts: list[bytes], known: set[bytes]) -> tuple[Counter[bytes], Counter[bytes], int]:
    """How many words and how many texts have each of the ``known`` beginnings, and the number of words."""
    in_words, in_texts, n = Counter(), Counter(), 0
    for text in texts:
        own: Counter[bytes] = Counter()
        for word, times in Counter(text.split()).items():
            n += times
            for start in _beginnings(word):
                if start not in known:
                    break
                own[start] += times
        in_words.update(own)
        in_texts.update(own.keys())
    return in_words, in_texts, n


def telling_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """The words of toxic texts that begin as ordinary ones seldom do, each as the beginning that saves most, repeats included."""
    often = _frequent(toxic)
    words, texts, n = _count(toxic, often)
    other_words, other_texts, m = _count(ordinary, often)
    telling = {
        s for s in often
        if words[s] * m > MORE_WORDS * (other_words[s] + 1) * n and texts[s] * len(ordinary) > MORE_TEXTS * (other_texts[s] + 1) * len(toxic)
    }
    found = ([s for s in _beginnings(w) if s in telling] for text in toxic for w in text.split())
    return [max(starts, key=lambda s: words[s] * len(s)) for starts in found if starts]


def trained_dictionary(samples: list[bytes]) -> bytes:
    """Strings of all ``samples``, chosen by zstandard.

    It leaves out what it finds too seldom, so it is trained again on what is missing, until nothing is.
    """
    out, missing = b"", samples
    while missing:
        try:
            trained = zstandard.train_dictionary(600, missing, k=16, d=6).as_bytes().split(_HEAD_END, 1)[-1]
        except zstandard.ZstdError:  # too little to train on
            trained = b""
        rest = [s for s in missing if s not in trained]
        if len(rest) == len(missing):
            trained, rest = b"".join(dict.fromkeys(missing)), []
        out, missing = trained + out, rest
    return out


@dataclass
class ToxicityModel:
    """What the workers need to score texts."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2 + GAINS * len(MATCHES)))

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "compressors"}

    def _compressor(self, content: bytes, min_match: int) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=14, chain_log=14, search_log=3, min_match=min_match,
            strategy=zstandard.STRATEGY_GREEDY if min_match < 7 else zstandard.STRATEGY_FAST,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

    def gains(self, parts: list[bytes]) -> list[np.ndarray]:
        """Bytes that the toxic dictionary saves in each window, for each of ``MATCHES``."""
        if not hasattr(self, "compressors"):
            # A filler of equal length keeps the distances to the ordinary text alike.
            self.compressors = [
                [self._compressor(self.ordinary + x, least) for x in (b"\1" * len(self.toxic), self.toxic)] for least in MATCHES
            ]
        lengths = [
            [np.fromiter(map(len, c.multi_compress_to_buffer(parts)), np.int64, len(parts)) for c in pair]
            for pair in self.compressors
        ]
        return [plain - toxic for plain, toxic in lengths]

    def features(self, texts: list[bytes]) -> np.ndarray:
        """For each text: 1, log of its windows, and log counts of windows with a gain of 1, 2, ... bytes."""
        out = np.zeros((len(texts), 2 + GAINS * len(MATCHES)))
        parts, owner = [], []
        for i, text in enumerate(texts):
            own = windows(text)
            out[i, 1] = len(own)
            parts += own
            owner += [i] * len(own)
            if parts and (len(parts) > 50_000 or i == len(texts) - 1):
                for k, gain in enumerate(self.gains(parts)):
                    gain = np.minimum(gain, GAINS)
                    np.add.at(out, (np.array(owner)[gain > 0], gain[gain > 0] + 1 + k * GAINS), 1)
                parts, owner = [], []
        out = np.log1p(out)
        out[:, 0] = 1
        return out

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps with halving."""

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - y @ (x @ w) + penalty / 2 * w @ w)

    w = np.zeros(x.shape[1])
    while True:
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            return w


def train(toxic: list[bytes], ordinary: list[bytes]) -> ToxicityModel:
    """A model from texts of both kinds; without one kind every text gets the same score."""
    toxic, ordinary = ([t.lower() for t in dict.fromkeys(texts)] for texts in (toxic, ordinary))
    samples = [w for t in ordinary for w in windows(t)]
    try:
        usual = zstandard.train_dictionary(8 * ORDINARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        usual = b"".join(samples)
    model = ToxicityModel(usual[-ORDINARY_BYTES:] or b" " * 8, trained_dictionary(telling_words(toxic, ordinary)) or b" " * 8)
    labels = np.array([1.0] * len(toxic) + [0.0] * len(ordinary))
    if len(labels):
        features = model.features(toxic + ordinary)
        model.weights = _logistic(features, labels)
        if toxic and ordinary:
            # A score of 0.5 is where all but a share of FALSE_ALARMS of the ordinary texts are below, or a stricter one.
            model.weights[0] -= max(0.0, float(np.quantile(features[len(toxic) :] @ model.weights, 1 - FALSE_ALARMS)))
    return model


def held_out() -> Column:
    """Whether no model may learn the label of a row: true for every fifth, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a random ``TOXIC_ROWS`` and ``ORDINARY_ROWS`` of the labelled documents at most.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null is no label).  Held-out rows are not used.
    """
    chosen = []
    for label, rows in ((1, TOXIC_ROWS), (0, ORDINARY_ROWS)):
        some = labels.where((F.col("toxic") == label) & ~held_out()).select("doc_id").distinct()
        chosen.append(some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).withColumn("toxic", F.lit(label)))
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    texts: dict[int, list[bytes]] = {1: [], 0: []}
    for row in sorted(found.collect(), key=lambda r: (r.doc_id, r.text or b"")):
        texts[row.toxic].append(bytes(row.text or b""))
    return train(texts[1], texts[0])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``, the probability that a text is toxic, from 0 to 1.

    Scores depend on the text alone; null counts as empty, and empty texts get a score too.  Every row
    and column is kept; a column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != score]
    rows = docs.select(*[F.col(f"`{c}`") for c in rest], F.col("text").cast("binary").alias(score))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shared.value.scores(texts))], batch.schema.names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(of_batches, f"{schema}, `{score}` double")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are more likely toxic than not."""
    score = free_name(docs, "score")
    scored = toxicity_scores(docs, train_on_labels(docs, labels), score)
    return scored.where(F.col(score) < 0.5).select(*[F.col(f"`{c}`") for c in docs.columns])
