"""Log-probabilities of texts from a log-bilinear neural language model.

The model first predicts a word's class and then the word inside it, both from
the word before.  The most frequent words are classes of their own, all others
share classes by their ending, and the end of a text is one more.  The number of
classes grows with the vocabulary.

The vectors of the classes are trained in numpy on the counts of class pairs.
Every word of a shared class then gets two vectors of its own from the table of
its neighbours: one for what it follows, one for what follows it.  Both are
trained with noise-contrastive estimation, and both steps are normalised exactly.
Inside a class, the word before counts by its class.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fluxline.llm.shared import map_batches, read_table, slices, stored

CLASSES = 1024  # at least
WIDTH, NOISE = 32, 10.0
# A word's own vectors start from its class's, which count as much as this many neighbours.
PRIOR = 20
# Neighbours in a group of words whose vectors are trained together.
GROUP = 500_000
END_WORD = b"\n"  # no word holds white space
# Counts of at most this many words, of at most 64 bytes each, are sent to every worker; rarer ones are joined.
KNOWN_WORDS = 1 << 18


class WordClasses(dict):
    """Class of each word, kept for the next texts."""

    def __init__(self, head: list[bytes], first: int, endings: int) -> None:
        super().__init__((w, i) for i, w in enumerate(head))
        self.first, self.endings = first, endings

    def __missing__(self, word: bytes) -> int:
        found = self.first + zlib.crc32(word[-2:]) % self.endings
        if len(self) < 200_000:
            self[word] = found
        return found


@dataclass
class Vocabulary:
    """Counts of the frequent words, most frequent first, and totals over all words."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    types: int
    ends: int
    ending_tokens: np.ndarray
    ending_types: np.ndarray

    @property
    def endings(self) -> int:
        return len(self.ending_tokens)

    @property
    def first(self) -> int:
        """The first class that words share."""
        return 7 * self.endings - 1

    @property
    def end(self) -> int:
        """The class of a text's end, which is the last."""
        return 8 * self.endings - 1

    @property
    def head(self) -> list[bytes]:
        return self.words[: self.first]

    def classes(self) -> WordClasses:
        return WordClasses(self.head, self.first, self.endings)


@dataclass
class ClassModel:
    """``before``: what each class expects next; ``after`` and ``bias``: what each class is; ``scores``: log10 P(class | class before)."""

    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray
    share: np.ndarray
    scores: np.ndarray


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) over all texts, with one end for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": list(found), "count": list(found.values())})

        for (rows,) in slices(batches):
            for text in rows:
                found.update((text or b"").lower().split())
            found[END_WORD] += len(rows)
            if len(found) > 300_000:
                yield batch()
                found.clear()
        if found:
            yield batch()

    counted = map_batches(texts.select(F.col("text").cast("binary")), count, "word binary, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def class_number(types: int) -> int:
    """Classes for this many distinct words: a multiple of eight, of which one eighth is shared by ending."""
    return max(CLASSES, 8 * round(1.25 * types ** (1 / 3)))


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals of a stored count table, and its words from the count on from which they fit the limit."""
    grade = F.floor(8 * F.log2("count"))
    short = (F.octet_length("word") <= 64) & (F.col("word") != END_WORD)
    grades = counts.where(short).groupBy(grade.alias("grade")).count().orderBy(F.desc("grade")).collect()
    least, total = 1 << 30, 0
    for row in grades:
        total += row["count"]
        if total > KNOWN_WORDS:
            break
        least = row.grade
    known = counts.where(short & (grade >= least)).toArrow().to_pydict()
    order = sorted(zip(known["count"], known["word"]), key=lambda x: (-x[0], x[1]))
    n, v, ends = counts.agg(F.sum("count"), F.count("*"), F.sum(F.when(F.col("word") == END_WORD, F.col("count")))).first()
    endings = class_number(v) // 8
    head = [w for _, w in order[: 7 * endings - 1]]
    outside = counts.where((F.col("word") != END_WORD) & ~F.col("word").isin(head)) if head else counts.where("false")
    tokens, types = np.zeros(endings), np.zeros(endings)
    ending = (F.crc32(F.substring("word", -2, 2)) % endings).cast("int")
    for row in outside.groupBy(ending.alias("at")).agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        tokens[row["at"]], types[row["at"]] = row.n, row.v
    return Vocabulary([w for _, w in order], np.array([c for c, _ in order], np.int64), n or 0, v, ends or 0, tokens, types)


def neighbour_table(texts: DataFrame, known: Vocabulary) -> DataFrame:
    """Rows (at, part, word, beside) and rows (pair, count), from one pass over all texts.

    The first hold the classes before and after each place of the words that share
    class ``at``; ``part`` divides a class into groups of bounded size.  The second
    count how often each class follows each other; the end of a text also stands
    before it.
    """
    head, first, endings, end = known.head, known.first, known.endings, known.end
    parts = np.ceil((known.ending_tokens + 1) / GROUP).astype(int)
    size_of = end + 1
    kinds = {"at": pa.int32(), "part": pa.int32(), "word": pa.binary(), "beside": pa.binary(), "pair": pa.int64(), "count": pa.int64()}

    def rows(**columns: object) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_pydict({name: pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind) for name, kind in kinds.items()})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {word: i for i, word in enumerate(head)} | {END_WORD: first}
        total = np.zeros(size_of**2, np.int64)

        def start() -> tuple[dict[bytes, int], list[np.ndarray], int]:
            """Numbers of the words, which go on from ``first`` with each new one, and the texts in these numbers."""
            return defaultdict(itertools.count(first + 1).__next__, own), [np.array([first], np.int32)], 0

        def batch() -> pa.RecordBatch:
            words = list(itertools.islice(numbers, len(own), None))
            at = np.fromiter((zlib.crc32(w[-2:]) % endings for w in words), np.int32, len(words))
            part = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % parts[at]
            number = np.concatenate(lines)
            line = np.concatenate([np.arange(first), [end], first + at]).astype(np.int16)[number]
            total[:] += np.bincount(line[:-1].astype(np.int64) * size_of + line[1:], minlength=size_of**2)
            places = np.flatnonzero(number > first)
            of = number[places] - (first + 1)
            places = places[np.argsort(of, kind="stable")]
            beside = np.stack([line[places - 1], line[places + 1]], axis=1).tobytes()
            offsets = np.concatenate([[0], 4 * np.cumsum(np.bincount(of, minlength=len(words)))]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(beside)])
            return rows(at=at, part=part, word=words, beside=packed)

        numbers, lines, size = start()
        for (some,) in slices(batches):
            words = []
            for text in some:
                words += (text or b"").lower().split()
                words.append(END_WORD)
            lines.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size > 2_000_000 or len(numbers) > 300_000:
                yield batch()
                numbers, lines, size = start()
        if size:
            yield batch()
        pairs = np.flatnonzero(total)
        yield rows(pair=pairs, count=total[pairs])

    schema = "at int, part int, word binary, beside binary, pair long, count long"
    return map_batches(texts.select(F.col("text").cast("binary")), collect, schema)


def pair_counts(neighbours: DataFrame, known: Vocabulary) -> np.ndarray:
    """The counts of class pairs in a stored table of neighbours: a row for each class before."""
    found = neighbours.where("pair is not null").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros((known.end + 1) ** 2)
    total[found["pair"].to_numpy()] = found["count"].to_numpy()
    return total.reshape(known.end + 1, -1)


def train(pairs: np.ndarray, width: int = WIDTH, noise: float = NOISE, epochs: int = 40, rate: float = 0.02, seed: int = 1) -> ClassModel:
    """Fit the log-bilinear model of the classes.

    The class before has a vector, which a matrix turns into the expected vector
    of the next; its product with a class's own vector, plus that class's bias,
    is the score.  Noise-contrastive estimation tells each seen pair from
    ``noise`` drawn ones.  As all classes fit into one matrix product, the mean
    over all possible noise stands in for a drawn sample.
    """
    random = np.random.default_rng(seed)
    share = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
    noisy = np.log(noise * share).astype(np.float32)
    row_totals = pairs.sum(axis=1)
    weight = np.sqrt(row_totals / max(1.0, row_totals.mean()))
    seen = (pairs / np.maximum(row_totals, 1)[:, None]).astype(np.float32)
    before, after = (random.normal(0, 0.1, (len(pairs), width)).astype(np.float32) for _ in range(2))
    turn, bias = np.eye(width, dtype=np.float32), np.log(share).astype(np.float32)
    parameters = [before, turn, after, bias]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    rows_seen, step = np.flatnonzero(row_totals), 0
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(rows_seen), max(1, len(rows_seen) // 128)):
            expected = before[rows] @ turn
            real = 1 / (1 + np.exp(noisy - expected @ after.T - bias))
            slope = seen[rows] * (real - 1) + noise * share.astype(np.float32) * real
            slope *= weight[rows, None].astype(np.float32)
            back = slope @ after
            of_before = np.zeros_like(before)
            of_before[rows] = back @ turn.T
            slopes = [of_before, before[rows].T @ back, slope.T @ expected, slope.sum(axis=0)]
            step += 1
            for p, g, m, s in zip(parameters, slopes, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    scores = (before @ turn @ after.T + bias).astype(np.float64)
    scores -= scores.max(axis=1, keepdims=True)
    scores = (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)
    return ClassModel(before @ turn, after, bias, share.astype(np.float32), scores)


def own_vectors(sums: np.ndarray, sizes: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """One Newton step per word from its class's vector, held back for rare words and bounded for all."""
    values, turn = np.linalg.eigh(curve.astype(np.float64))
    values = np.maximum(values, 1e-9)
    step = sums @ turn / (sizes[:, None] * values + PRIOR * values.mean())
    step /= np.maximum(1, np.sqrt((step**2 * values).sum(axis=1, keepdims=True)))
    return (step @ turn.T).astype(np.float16)


def alike(sizes: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One word of each kind, and every word's kind: words seen once, beside the same class, have the same vector."""
    kinds = np.where(sizes == 1, beside, -1 - np.arange(len(sizes)))
    return np.unique(kinds, return_index=True, return_inverse=True)[1:]


def train_words(neighbours: DataFrame, known: Vocabulary, pairs: np.ndarray, model: ClassModel) -> DataFrame:
    """Rows (word, count, vectors, shift) for all words that share classes.

    ``vectors`` holds what the word adds to its class's vectors, as what follows
    and as what is followed; ``shift`` is what that adds to the log of the sum over
    all next classes.  Rows without a word hold, for class ``count``, the sum of its
    words' shares after each class.
    """
    first, in_class = known.first, known.ending_tokens + known.ending_types + 1
    shared = neighbours.sparkSession.sparkContext.broadcast((model.before, model.after, model.bias, model.share, pairs[:, first:-1].astype(np.float32), pairs[first:-1].astype(np.float32)))

    def fit(table: pa.Table) -> pa.Table:
        before, after, bias, share, into, out_of = shared.value
        at = table["at"][0].as_py()
        coded = table["word"].combine_chunks().dictionary_encode()
        beside = table["beside"].combine_chunks()
        of = np.repeat(coded.indices.to_numpy(), pc.binary_length(beside).to_numpy() // 4)
        places = np.frombuffer(b"".join(beside.to_pylist()), np.int16).reshape(-1, 2)[np.argsort(of, kind="stable")]
        sizes = np.bincount(of)
        starts = np.cumsum(sizes) - sizes
        part = (sizes + 1) / in_class[at]

        # Noise words are drawn from the class by their share, so the number of them cancels out.
        seen = into[:, at].astype(np.float64)
        sums = np.add.reduceat(before[places[:, 0]], starts).astype(np.float64) - part[:, None] * (seen @ before)
        inner = own_vectors(sums, sizes, (before * seen[:, None]).T @ before / max(1, seen.sum()))

        noisy = NOISE * share
        plain = after @ before[first + at] + bias
        real = 1 / (1 + noisy * np.exp(-plain))
        sums = np.add.reduceat((after * (1 - real)[:, None])[places[:, 1]], starts).astype(np.float64) - sizes[:, None] * ((noisy * real) @ after)
        weight = (out_of[at] / max(1, out_of[at].sum()) + noisy) * real * (1 - real)
        outer = own_vectors(sums, sizes, (after * weight[:, None]).T @ after)

        mass = np.zeros(len(before))
        chance = np.exp(plain - plain.max())
        chance /= chance.sum()
        some, kind = alike(sizes, places[starts, 0])
        parts = np.bincount(kind, part)
        for i in range(0, len(some), 2048):
            mass += parts[i : i + 2048] @ np.exp(inner[some[i : i + 2048]].astype(np.float32) @ before.T)
        some, kind = alike(sizes, places[starts, 1])
        shifts = [np.log(np.exp(outer[some[i : i + 2048]].astype(np.float32) @ after.T) @ chance) for i in range(0, len(some), 2048)]
        shift = np.concatenate(shifts).astype(np.float32)[kind]
        vectors = [x.tobytes() for x in np.hstack([inner, outer])]
        return pa.table({
            "word": pa.array([*coded.dictionary.to_pylist(), None], pa.binary()), "count": pa.array([*sizes.tolist(), at], pa.int64()),
            "vectors": pa.array([*vectors, mass.tobytes()], pa.binary()), "shift": pa.array([*shift.tolist(), 0.0], pa.float32()),
        })

    return neighbours.where("word is not null").select("at", "part", "word", "beside").groupBy("at", "part").applyInArrow(fit, "word binary, count long, vectors binary, shift float")


def own_score(vectors: np.ndarray, shift: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """What words' own vectors add to log10 P, given the vectors of the classes on both sides."""
    return (np.vecdot(vectors.astype(np.float32), np.hstack([before, after])) - shift) / np.log(10)


def score_texts(docs: DataFrame, words: DataFrame, known: Vocabulary, model: ClassModel) -> DataFrame:
    """Score every whole text; the input's other columns stay in the struct ``doc``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``base_score`` (log10 by add-one word counts alone) and ``score`` (log10 by the
    model).  A null text counts as empty.  Repeated rows are scored alike.
    """
    every = known.tokens + known.types + 1
    in_class = known.ending_tokens + known.ending_types + 1
    first, end, endings, n_head = known.first, known.end, known.endings, len(known.head)
    place = {w: i for i, w in enumerate(known.words)}
    vectors, shift = np.zeros((len(place) + 1, 2 * WIDTH), np.float16), np.zeros(len(place) + 1, np.float32)
    if len(place) > n_head:
        frequent = words.where((F.octet_length("word") <= 64) & (F.col("count") >= int(known.counts[-1]))).select("word", "vectors", "shift").toArrow()
        at = [place[w] for w in frequent["word"].to_pylist()]
        vectors[at] = np.frombuffer(b"".join(frequent["vectors"].to_pylist()), np.float16).reshape(-1, 2 * WIDTH)
        shift[at] = frequent["shift"].to_numpy()
    # Shares of the words in each shared class after each class; one share is for a word never seen.
    mass = np.tile(1 / in_class, (end + 1, 1))
    for row in words.where("word is null").select("count", "vectors").toLocalIterator():
        mass[:, row["count"]] += np.frombuffer(row["vectors"])
    scores = model.scores.copy()
    scores[:, first:end] -= np.log10(mass) + np.log10(in_class)
    # After the words come the text's end and, last, any word that is not among them.
    base = np.log10((np.append(known.counts, [known.ends, 0]) + 1) / every)
    inside = np.log10(np.append(known.counts, [0, 0]) + 1.0)
    inside[:n_head] = 0
    class_by_ending = lambda word: first + zlib.crc32(word[-2:]) % endings
    shared = docs.sparkSession.sparkContext.broadcast((known.words, base, inside, scores.astype(np.float32), vectors, shift, model.before, model.after))
    end_known = int(known.ends > 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, base, inside, scores, vectors, shift, before, after = shared.value
        place = {w: i for i, w in enumerate(words)} | {END_WORD: len(words)}
        class_of = np.array([*range(n_head), *(class_by_ending(w) for w in words[n_head:]), end, end], np.int32)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                tokens, starts = [], []
                for text in part.column(1).to_pylist():
                    starts.append(len(tokens))
                    tokens += (text or b"").lower().split()
                    tokens.append(END_WORD)
                found = np.fromiter(map(place.get, tokens, itertools.repeat(-1)), np.int32, len(tokens))
                unknown = np.flatnonzero(found == -1)
                rest = [tokens[i] for i in unknown.tolist()]
                line = np.append(np.int32(end), class_of[found])
                line[unknown + 1] = [class_by_ending(w) for w in rest]
                own = np.flatnonzero((found >= n_head) & (found < len(words)))
                value = scores[line[:-1], line[1:]] + inside[found]
                for i in range(0, len(own), 16_384):
                    some = own[i : i + 16_384]
                    value[some] += own_score(vectors[found[some]], shift[found[some]], before[line[some]], after[line[some + 2]])
                n_tokens = np.diff([*starts, len(tokens)])
                ends = np.searchsorted(unknown, [*starts, len(tokens)])
                sums = (np.add.reduceat(x, starts) for x in (base[found], value))
                kinds = ((rest, pa.binary()), (line[unknown], pa.int32()), (line[unknown + 2], pa.int32()))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, t)) for x, t in kinds]
                columns = [pa.array(x) for x in (n_tokens, n_tokens - np.diff(ends) - 1 + end_known, *sums)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns, *lists], ["doc", "n_tokens", "n_known", "base_score", "score", "rest", "left", "right"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = shared.value[-2:]
        for batch in batches:
            row, counts, packed, shift, left, right = batch.columns
            vectors = np.frombuffer(b"".join(packed.to_pylist()), np.float16).reshape(-1, 2 * WIDTH)
            more = own_score(vectors, shift.to_numpy(), before[left.to_numpy()], after[right.to_numpy()])
            seen = np.log10(counts.to_numpy() + 1.0)
            yield pa.RecordBatch.from_pydict({"row": row, "more_base": seen, "more_score": seen + more})

    rows = docs.select(F.struct(*(x for x in docs.columns if x != "text")).alias("doc"), F.col("text").cast("binary").alias("text"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double, rest array<binary>, left array<int>, right array<int>"
    scored = stored(map_batches(rows, score, schema).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("rest", "left", "right")).alias("x")).select("row", F.col("x.rest").alias("word"), "x.left", "x.right")
    met = rare.join(words.where("word is not null"), "word").select("row", "count", "vectors", "shift", "left", "right")
    added = map_batches(met, add, "row long, more_base double, more_score double").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum("more_base").alias("more_base"), F.sum("more_score").alias("more_score")
    )
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(added, "row", "left").select(
        "doc", "n_tokens", plus("n_known", "more_known"), plus("base_score", "more_base"), plus("score", "more_score")
    )


def learn_words(texts: DataFrame, known: Vocabulary, epochs: int = 40) -> tuple[ClassModel, DataFrame]:
    """The trained classes and the stored table of the other words' vectors."""
    neighbours = stored(neighbour_table(texts, known), "neighbours")
    pairs = pair_counts(neighbours, known)
    model = train(pairs, epochs=epochs)
    return model, stored(train_words(neighbours, known, pairs, model), "word-vectors")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    training = docs.where(~held_out).select("text")
    counts = stored(count_words(training), "word-counts")
    known = learn_vocabulary(counts)
    model, words = learn_words(training, known)
    scored = score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), words, known, model)
    return scored.select(
        "doc.doc_id", "doc.held_out", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
