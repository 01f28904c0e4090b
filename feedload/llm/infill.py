"""Fill-in-the-middle training texts: the middle moves to the end, and the text can be rebuilt.

A text is cut in two places into prefix, middle and suffix, at borders of tokens: runs of
ASCII letters, and single other characters.  Two orders exist besides the plain text:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

Many texts are rearranged at once, as one array of bytes.  All bytes between two cuts
move by the same distance, so differences of distances at the cuts, summed up, tell
every byte how far it goes, and one scatter writes them all.  Restoring finds the
marks, works out the same distances and gathers the bytes from where they went.

Texts that are empty or hold a mark themselves stay plain.  A null text counts as an
empty one.  What happens to a row depends on its text and draws alone, so repeated
rows give repeated results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedload.llm.words import portions, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of a mark
PLAIN, PSM, SPM = "plain", "psm", "spm"
PORTION = 2 << 20  # bytes rearranged at once
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


def draws(key: Column, epoch: int = 1) -> Column:
    """Four even numbers below 2^32 that depend on ``key`` and ``epoch`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)))


def token_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where tokens start in the bytes of several texts."""
    letter = LETTER[data]
    joined = letter & np.concatenate([[False], letter[:-1]])
    joined[begins[begins < len(data)]] = False
    return np.flatnonzero(~joined & ((data & 0xC0) != 0x80))


def moved(sizes: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """The new place of every byte, from the sizes of neighbouring pieces and how far each piece moves."""
    steps = np.zeros(int(sizes.sum()) + 1, np.int64)
    np.add.at(steps, np.cumsum(sizes) - sizes, np.diff(distances, prepend=0))
    return np.cumsum(steps[:-1]) + np.arange(len(steps) - 1)


def displacements(sizes: np.ndarray, spm: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far prefix, middle and suffix of each text move, and where each output starts, with the end.

    ``sizes`` has a row for each text with the bytes of its three pieces.
    """
    prefix, middle, suffix = sizes.T
    total = sizes.sum(axis=1)
    before = np.cumsum(total) - total
    starts = np.concatenate([[0], np.cumsum(total + 3 * MARK * marked)])
    shift = starts[:-1] - before
    to_prefix = np.where(spm, suffix + 2 * MARK, MARK)
    to_suffix = np.where(spm, MARK - prefix, 2 * MARK) - middle
    distances = np.stack([to_prefix, suffix + 3 * MARK, to_suffix], axis=1) * marked[:, None]
    return distances + shift[:, None], starts


def rearrange(texts: list[bytes], numbers: np.ndarray, plain_percent: int, spm_percent: int) -> pa.StructArray:
    """``output``, ``form``, ``n`` tokens, and characters of prefix and middle for each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    tokens = token_starts(data, ends[:-1])
    first = np.searchsorted(tokens, ends)
    count = np.diff(first)
    cuts = np.sort(numbers[:, :2] % (count + 1)[:, None], axis=1)
    bounds = np.append(tokens, len(data))[first[:-1, None] + cuts]
    bounds = np.where(cuts == count[:, None], ends[1:, None], bounds)

    holds_mark = np.array([any(mark in t for mark in (PREFIX, SUFFIX, MIDDLE)) for t in texts], bool)
    marked = (count > 0) & ~holds_mark & (numbers[:, 2] % 100 < 100 - plain_percent)
    spm = marked & (numbers[:, 3] % 100 < spm_percent)
    sizes = np.diff(np.column_stack([ends[:-1], bounds, ends[1:]]), axis=1)
    distances, starts = displacements(sizes, spm, marked)

    out = np.empty(int(starts[-1]), np.uint8)
    out[moved(sizes.ravel(), distances.ravel())] = data
    prefix, middle, suffix = sizes.T
    places = {
        PREFIX: np.where(spm, suffix + MARK, 0),
        SUFFIX: np.where(spm, 0, prefix + MARK),
        MIDDLE: prefix + suffix + 2 * MARK,
    }
    for mark, place in places.items():
        out[(starts[:-1] + place)[marked, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)

    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    lengths = np.diff(characters[np.column_stack([ends[:-1], bounds])], axis=1)
    form = np.where(marked, np.where(spm, SPM, PSM), PLAIN)
    fields = {
        "output": joined_texts(starts, out),
        "form": pa.array(form.tolist(), pa.string()),
        "n": pa.array(count),
        "prefix_chars": pa.array(lengths[:, 0], mask=~marked),
        "middle_chars": pa.array(lengths[:, 1], mask=~marked),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def joined_texts(starts: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def restore(outputs: list[bytes], forms: list[str]) -> pa.Array:
    """The texts that ``rearrange`` was given, from what it wrote."""
    marked = np.array([form != PLAIN for form in forms], bool)
    spm = np.array([form == SPM for form in forms], bool)
    sizes = np.zeros((len(outputs), 3), np.int64)
    for i, (output, form) in enumerate(zip(outputs, forms)):
        if form == PLAIN:
            sizes[i, 0] = len(output)
            continue
        second, last = output.index(PREFIX if form == SPM else SUFFIX), output.index(MIDDLE)
        pieces = second - MARK, last - second - MARK
        prefix, suffix = pieces[::-1] if form == SPM else pieces
        sizes[i] = prefix, len(output) - last - MARK, suffix
    distances, _ = displacements(sizes, spm, marked)
    data = np.frombuffer(b"".join(outputs), np.uint8)[moved(sizes.ravel(), distances.ravel())]
    return joined_texts(np.concatenate([[0], np.cumsum(sizes.sum(axis=1))]), data)


def infilled(text: Column, numbers: Column, plain_percent: int = 10, spm_percent: int = 20) -> Column:
    """A text's training form: ``output``, ``form``, ``n`` tokens, ``prefix_chars`` and ``middle_chars`` (null if plain).

    ``numbers`` are four draws: the first two choose the cuts, the third whether the text stays
    plain (``plain_percent`` of texts), the fourth whether a rearranged one is ``spm`` (``spm_percent`` of them).
    """

    def written(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        whole = text_bytes(texts)
        drawn = numbers.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)
        parts = [rearrange(whole[a:b], drawn[a:b], plain_percent, spm_percent) for a, b in portions(whole, PORTION)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    kind = pa.struct([("output", pa.string()), ("form", pa.string()), ("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
    return F.arrow_udf(written, "struct<output: string, form: string, n: long, prefix_chars: long, middle_chars: long>")(text, numbers)


def restored(output: Column, form: Column) -> Column:
    """The original text of an output in a given form."""

    def read(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        whole, kinds = text_bytes(outputs), forms.to_pylist()
        parts = [restore(whole[a:b], kinds[a:b]) for a, b in portions(whole, PORTION)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.arrow_udf(read, "string")(output, form)
