"""Fill-in-the-middle training texts: the middle of a text moves to its end.

A text is cut in two places into prefix, middle and suffix, which are written behind their
marks.  A batch of texts is one array of bytes.  Two cuts a text say by how much each piece
moves; the differences between neighbouring pieces, summed up, give every byte its way to the
output, and one scatter writes it.  Restoring finds the marks and gathers the bytes back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadgate.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
BYTES_AT_ONCE = 1 << 20


def token_ends(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the tokens of texts end: a token is a word with the white space before it, or the
    white space that ends a text.  ``ends`` has the end of each text in ``data``."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    stops = np.zeros(len(data) + 1, bool)
    stops[1:-1] = ~space[:-1] & space[1:]
    stops[ends] = True
    stops[0] = False
    return np.flatnonzero(stops)


def displaced(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """New position of each of ``size`` bytes when the pieces at ``starts`` move to ``targets``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(targets - starts, prepend=0))
    return np.arange(size) + np.cumsum(steps[:-1])


def _split(data: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    whole, ends = data.tobytes(), np.cumsum(sizes)
    return [whole[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]


def rearrange(texts: list[bytes], forms: np.ndarray, first: np.ndarray, second: np.ndarray
              ) -> pd.DataFrame:
    """Rearranged texts, with their tokens and the characters of prefix and middle.

    The cuts follow ``first`` and ``second`` modulo one more than the number of tokens.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes)
    stops = np.append(0, token_ends(data, ends))
    upto = np.searchsorted(stops, ends, "right") - 1  # tokens up to each text's end
    before = np.append(0, upto[:-1])
    tokens = upto - before
    cuts = np.sort([first % (tokens + 1), second % (tokens + 1)], axis=0)
    begin = ends - sizes
    one, two = np.where(cuts > 0, stops[before + cuts], begin)
    moved, spm = forms != PLAIN, forms == SPM
    new_sizes = sizes + 3 * len(PREFIX) * moved
    new = np.cumsum(new_sizes) - new_sizes
    mark = len(PREFIX) * moved
    prefix, middle, suffix = one - begin, two - one, ends - two
    # plain texts stay in one piece, as if all of it were prefix, middle and suffix in a row
    to_prefix = new + mark + np.where(spm, suffix + mark, 0)
    to_suffix = new + mark + np.where(spm, 0, prefix + mark + np.where(moved, 0, middle))
    to_middle = np.where(moved, new + new_sizes - middle, new + prefix)
    out = np.empty(int(new_sizes.sum()), np.uint8)
    pieces = np.array([begin, one, two]), np.array([to_prefix, to_middle, to_suffix])
    out[displaced(*(p.T.ravel() for p in pieces), len(data))] = data
    for text, at in ((PREFIX, to_prefix), (MIDDLE, to_middle), (SUFFIX, to_suffix)):
        letters = np.frombuffer(text.encode(), np.uint8)
        out[(at[moved] - len(letters))[:, None] + np.arange(len(letters))] = letters
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    count = lambda a, b: pd.Series(characters[b] - characters[a], dtype="Int64").where(moved)
    return pd.DataFrame({"output": _split(out, new_sizes), "tokens": tokens,
                         "prefix_chars": count(begin, one), "middle_chars": count(one, two)})


def put_back(outputs: list[bytes], forms: np.ndarray) -> list[bytes]:
    """The texts that ``rearrange`` made ``outputs`` from."""
    sizes = np.fromiter(map(len, outputs), np.int64, len(outputs))
    data, ends = np.frombuffer(b"".join(outputs), np.uint8), np.cumsum(sizes)
    moved = forms != PLAIN
    found = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">"))
                           & np.isin(data[1:-1], [ord(m[1]) for m in (PREFIX, SUFFIX, MIDDLE)]))
    owner = np.searchsorted(ends, found, "right")
    found = found[moved[owner] & (found + len(PREFIX) <= ends[owner])]
    at = found.reshape(-1, 3)  # marks in the order of the output
    width, spm = len(PREFIX), forms[moved] == SPM
    begin, end = at + width, np.column_stack([at[:, 1:], ends[moved]])
    order = np.where(spm[:, None], [1, 2, 0], [0, 2, 1])  # prefix, middle, suffix
    begin, end = (np.take_along_axis(x, order, axis=1) for x in (begin, end))
    old_sizes = sizes - 3 * width * moved
    old = np.cumsum(old_sizes) - old_sizes
    # where each piece of the text starts, and from where it comes
    starts, sources = np.repeat(old[:, None], 3, axis=1), np.repeat((ends - sizes)[:, None], 3, axis=1)
    lengths = end - begin
    starts[moved] += np.cumsum(lengths, axis=1) - lengths
    sources[moved] = begin
    return _split(data[displaced(starts.ravel(), sources.ravel(), int(old_sizes.sum()))], old_sizes)


def _draw(key: Column, seed: int, nth: int) -> Column:
    """The ``nth`` number below 2^32 drawn for a row's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(text: Column, key: Column, seed: int = 42, moved_percent: int = 50,
                   spm_percent: int = 80) -> Column:
    """Rearrange whole texts: a struct of form, output, tokens, prefix_chars and middle_chars.

    Of all texts ``moved_percent`` are rearranged, and of these ``spm_percent`` begin with their
    suffix ("spm"), the others with their prefix ("psm").  Cuts lie between tokens and, like
    the form, depend on ``seed`` and the row's ``key`` alone, so rows with equal keys are cut
    alike; a null key counts as empty.  Null and empty texts, and those that hold a mark, stay
    as they are ("plain"), with null for the characters of prefix and middle.
    """
    text = F.coalesce(text, F.lit(""))
    stays = (text == "") | (_draw(key, seed, 2) % 100 >= moved_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        stays = stays | F.contains(text, F.lit(mark))
    form = F.when(stays, PLAIN).when(_draw(key, seed, 3) % 100 < spm_percent, SPM).otherwise(PSM)

    def each(texts: pd.Series, forms: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
        parts = [rearrange(texts[s].tolist(), *(x[s].to_numpy() for x in (forms, first, second)))
                 .assign(form=forms[s].to_numpy())
                 for s in slices(texts.map(len).to_numpy(), BYTES_AT_ONCE)]
        return pd.concat(parts, ignore_index=True)[["form", "output", "tokens", "prefix_chars",
                                                     "middle_chars"]]

    made = F.pandas_udf(each, "form string, output binary, tokens long, prefix_chars long, "
                              "middle_chars long")
    return made(text.cast("binary"), form, _draw(key, seed, 0), _draw(key, seed, 1))


def restore(output: Column, form: Column) -> Column:
    """The original texts, as bytes, from outputs of ``fill_in_middle`` and their forms."""

    def each(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([text for s in slices(outputs.map(len).to_numpy(), BYTES_AT_ONCE)
                          for text in put_back(outputs[s].tolist(), forms[s].to_numpy())], dtype=object)

    return F.pandas_udf(each, "binary")(output.cast("binary"), form)
