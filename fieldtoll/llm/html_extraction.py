"""Extract the main text of web pages by labelling their blocks with a linear-chain CRF."""

from __future__ import annotations

from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, make_valid_utf8

from fieldtoll.llm.arrays import limit_arrow_batch_size
from fieldtoll.llm.crf import ChainCrf, LabelledChain, fit_crf
from fieldtoll.llm.expressions import text_or_empty
from fieldtoll.llm.frames import bounded_sample
from fieldtoll.llm.html_blocks import extract_leaf_blocks
from fieldtoll.llm.html_features import extract_block_features


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 600,
    html_column: str = "html",
    main_text_column: str = "main_text",
) -> ChainCrf:
    """Train a block classifier on pages labelled with their main text, one line per block.

    The model is fitted in a single process on a deterministic sample of at most `max_pages`
    distinct pages. A null main text means the page has no main content. Training fails if the
    sample contains no blocks.
    """
    columns = _to_valid_utf8(html_column).alias("html"), _to_valid_utf8(
        main_text_column
    ).alias("main_text")
    chains = []
    for html, main_text in bounded_sample(
        labelled_pages.select(*columns), max_pages
    ).collect():
        content_lines = {" ".join(line.split()) for line in main_text.split("\n")}
        blocks = extract_leaf_blocks(html)
        labels = [block.text in content_lines for block in blocks]
        chains.append(LabelledChain(*extract_block_features(blocks), labels))
    return fit_crf(chains)


def extract_main_text(
    pages: DataFrame, model: ChainCrf, html_column: str = "html", output: str = "text"
) -> DataFrame:
    """Add each page's main text as the `output` column, replacing it if it already exists.

    The text has one line per content block, in document order. Character references are decoded
    and whitespace, including `<br>`, is collapsed to single spaces. Scripts, styles, controls and
    hidden elements are always excluded. Missing and unmatched end tags are tolerated.

    Pages are parsed in full regardless of length or depth. A null or empty page, or one with no
    content blocks, yields ''. Rows are processed independently, so duplicate rows get identical
    text and no shuffle is needed.
    """

    def extract_page_text(html: str) -> str:
        blocks = extract_leaf_blocks(html)
        content_blocks = compress(blocks, model.decode(*extract_block_features(blocks)))
        return "\n".join(block.text for block in content_blocks)

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_page_text, batch.to_pylist()), pa.string())

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn(output, extract(_to_valid_utf8(html_column)))


def _to_valid_utf8(column: str) -> Column:
    return make_valid_utf8(expr(text_or_empty(column)))
