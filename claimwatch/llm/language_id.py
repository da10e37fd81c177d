"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's dictionary
is raw text of that language; a text goes to the language whose dictionary leaves the
fewest bytes.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwatch.functions.joins import bounded_broadcast

# Per language: at most this many labelled documents, and this many characters of each,
# make up the dictionary.
DICTIONARY_DOCUMENTS = 200
DICTIONARY_CHARS = 500
# Texts are compressed in pieces of this many characters, so that a long text is still
# judged by the dictionary and not by its own earlier pages.
PIECE_CHARS = 2_000
COMPRESSION_LEVEL = 6
UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> str:
    """Lower-case words alone: case, digits and punctuation say little about a language."""
    return _NO_LETTERS.sub(" ", text.lower())


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, source_size=PIECE_CHARS, dict_size=len(content),
        write_content_size=False, write_checksum=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def language_dictionaries(labelled: DataFrame, documents: int = DICTIONARY_DOCUMENTS,
                          chars: int = DICTIONARY_CHARS) -> dict[str, bytes]:
    """Raw dictionary content per language, from ``text, lang`` rows.

    A language gives the ``documents`` texts that come first by hash, each with ``chars``
    characters from its middle, which is rarely a heading or licence line. The hash
    threshold that leaves about that many is found from the language's row count, so the
    sample is small before it is gathered.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.count("*").alias("rows"))
    # Twice the wanted number passes the threshold on average; the aggregate keeps the first.
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    # A quotient, since the product of order and rows can exceed 64 bits.
    highest = F.expr(f"{((2 * documents) << 40) - 1}L div rows")
    middle = F.greatest(F.floor(F.length("text") / 2) - chars // 2, F.lit(0)).cast("int") + 1
    chosen = (usable.join(bounded_broadcast(counts), "lang").where(order <= highest)
              .select("lang", order.alias("order"), F.substring("text", middle, F.lit(chars)).alias("part"))
              .groupBy("lang").agg(F.slice(F.array_sort(F.collect_set(F.struct("order", "part"))), 1, documents)
                                   .alias("parts")))
    return {row.lang: "\n".join(_letters(p.part) for p in row.parts).encode() for row in chosen.collect()}


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                       text_col: str = "text", margin: float = 0.0) -> DataFrame:
    """The language of each whole text: ``doc_id, lang_pred, score``.

    ``score`` grows from 0 (another language compresses as well) to 1. A text whose best
    language saves less than ``margin`` of the second best's size is rejected as ``und``,
    as is a null text or one without a letter; those have score 0. Of equal sizes the
    alphabetically first language wins. With no dictionaries everything is ``und``.
    Other columns are ignored and repeated rows kept.
    """
    languages = sorted(dictionaries)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def classify(texts: pa.Array) -> pa.Array:
        compressors = [_compressor(dictionaries[language]) for language in languages]
        found, scores = [], []
        for text in texts.to_pylist():
            best, score = UNKNOWN, 0.0
            if text is not None and compressors:
                text = _letters(text)
                pieces = [text[i:i + PIECE_CHARS].encode() for i in range(0, len(text), PIECE_CHARS)]
                sizes = [sum(len(c.compress(piece)) for piece in pieces) for c in compressors]
                order = sorted(range(len(sizes)), key=sizes.__getitem__)
                saved = 1 - sizes[order[0]] / sizes[order[1]] if len(order) > 1 else 1.0
                if saved >= margin:
                    best, score = languages[order[0]], min(1.0, saved)
            found.append(best)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    lettered = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    return documents.select(F.col(id_col).alias("doc_id"), classify(lettered).alias("found")).select(
        "doc_id", "found.lang_pred", "found.score")
