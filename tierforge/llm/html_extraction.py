"""Extract the main text of web pages by inferring each host's template (based on Arasu and Garcia-Molina, 2003).

Tokens generated together by a template have the same count on any given page, so they share an occurrence vector and
form an equivalence class. A class is valid if its tokens appear in a consistent order and it nests with the other
classes. The valid classes make up the template: their text is boilerplate, and the gaps between their tokens are
slots. The article is the part of the template whose slots contain most of the host's body text.

Occurrence vectors are never materialized. Each page gets a pseudorandom weight, and the weighted sum of a token's
counts serves as a fingerprint of its vector. The sums are partially aggregated before the shuffle, so skewed hosts
are not a problem.

A layout is a group of pages from one host with the same set of tags. Every class contains an end tag, so it appears
on either all or none of a layout's pages. A layout's template includes only its own classes, and therefore has no
more tokens than one of its pages.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.llm.frames import pack_columns, stored, unpack_columns, to_utf8_bytes
from tierforge.llm.markup import HEADING_TAGS, Block, Page, is_text_token, parse_page
from tierforge.llm.url_filter import url_host
from tierforge.operators.lookup import lookup_join

BROADCAST_TOKENS = 500_000

_PAGES_PER_LANE = 2000
_MAX_VIOLATION_RATE = 0.1
_DOMINANT_SHARE = 2 / 3
_LINK_DENSITY_THRESHOLD = 0.6
_COPIED_SHARE = 0.75
_PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
_LIST_TAGS = frozenset({"ul", "ol", "dl"})
_RECORD_TAGS = frozenset({"article", "div", "li"})


class ClassMember(NamedTuple):
    """A token's equivalence class and position in it, plus the class's size, page count and repeatability on a page.

    ``chars`` is the mean length of the body text directly inside the element that the token opens. A ``rare``
    class appears on only a small fraction of the host's pages.
    """

    vector: int
    place: int
    size: int
    pages: int
    repeats: int
    chars: int
    rare: int = 0


Template = dict[int, ClassMember]


def _decode_templates(
    layouts: pa.Array, encoded_templates: pa.Array
) -> Iterator[Template]:
    cache = {}
    for layout, encoded in zip(layouts.to_pylist(), encoded_templates):
        if layout not in cache:
            rows = (
                encoded.values.to_numpy()
                .reshape(-1, 1 + len(ClassMember._fields))
                .tolist()
                if encoded.is_valid
                else []
            )
            cache[layout] = {token: ClassMember(*fields) for token, *fields in rows}
        yield cache[layout]


def _direct_text_lengths(page: Page, blocks: Sequence[Block]) -> list[int]:
    """Return the length of the non-link text directly inside each element."""
    lengths = [0] * len(page.elements)
    for block in blocks:
        lengths[block.element] += len(block.text) - block.linked
    return lengths


def _tokenise(sources: pa.Array) -> pa.Array:
    """Return each page's token sequence, plus the count and direct text length of each distinct token."""
    sequences, token_stats = [], []
    for source in sources:
        page, chars_by_token = (
            parse_page(source.as_py().decode(errors="replace")),
            Counter(),
        )
        for element, text_length in zip(
            page.elements, _direct_text_lengths(page, page.blocks)
        ):
            chars_by_token[element.role] += text_length
        sequences.append(np.array(page.tokens))
        token_stats.append(
            np.array(
                [
                    (token, n, chars_by_token.get(token, 0))
                    for token, n in Counter(page.tokens).items()
                ]
            ).T
        )
    columns = [
        pa.array(list(column), pa.list_(pa.int64()))
        for column in (sequences, *zip(*token_stats))
    ]
    return pa.StructArray.from_arrays(columns, ["sequence", "token", "n", "chars"])


def find_template_violations(tokens: Sequence[int], template: Template) -> set[int]:
    """Return the classes that are out of order on a page, or overlap a better-supported class instead of nesting."""
    violations, stack = set(), []
    for token in tokens:
        member = template.get(token)
        if member is None or member.vector in violations:
            continue
        depth = next(
            (
                depth
                for depth, entry in enumerate(stack)
                if entry.vector == member.vector
            ),
            len(stack),
        )
        expected_position = stack[depth].place + 1 if depth < len(stack) else 0
        # Fixed text may fill one instance of a repeating element, e.g. a notice in one of an article's paragraphs.
        overlapping = [] if is_text_token(token) else stack[depth + 1 :]
        if member.place != expected_position or any(
            (other.pages, other.size) > (member.pages, member.size)
            for other in overlapping
        ):
            violations.add(member.vector)
            del stack[depth : depth + 1]
        else:
            violations.update(inner.vector for inner in overlapping)
            stack[depth : depth + 1 + len(overlapping)] = (
                [member] if member.place + 1 < member.size else []
            )
    return violations


def _flag_record_elements(page: Page, template: Template) -> list[bool]:
    """Flag the elements inside a repeating record with several fixed fields and no heading, such as a user comment."""
    members = [template.get(element.role) for element in page.elements]
    heading_classes = {
        member.vector
        for element, member in zip(page.elements, members)
        if member and element.tag in HEADING_TAGS
    }
    in_record = [False]
    for element, member in zip(page.elements[1:], members[1:]):
        starts_record = (
            member
            and member.repeats
            and member.place == 0
            and member.size > 4
            and member.vector not in heading_classes
        )
        in_record.append(
            in_record[element.parent]
            or bool(starts_record and element.tag in _RECORD_TAGS)
        )
    return in_record


def _find_main_element(page: Page, blocks: Sequence[Block], template: Template) -> int:
    """Descend from the root while one child contains most of the body text and no child is a prose element."""
    weights = _direct_text_lengths(page, blocks)
    for index, element in enumerate(page.elements):
        if weights[index] and element.role in template:
            # A slot's mean text length across the host is a better signal than its length on this page.
            weights[index] = max(1, template[element.role].chars)
    children = [[] for _ in page.elements]
    for index in reversed(range(1, len(page.elements))):
        if weights[index]:
            weights[page.elements[index].parent] += weights[index]
            children[page.elements[index].parent].append(index)

    main = 0
    while children[main] and page.elements[main].tag != "article":
        heaviest = max(children[main], key=weights.__getitem__)
        has_prose = any(
            page.elements[child].tag in _PROSE_TAGS for child in children[main]
        )
        if (
            has_prose
            or page.elements[heaviest].tag in _LIST_TAGS
            or weights[heaviest] < _DOMINANT_SHARE * weights[main]
        ):
            break
        main = heaviest
    return main


def _total_text_length(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _extract_article_blocks(page: Page, template: Template) -> list[Block]:
    elements = page.elements

    def is_menu(block: Block) -> bool:
        element = elements[block.element]
        return (
            block.linked >= _LINK_DENSITY_THRESHOLD * len(block.text)
            and not element.article
            and element.tag not in _PROSE_TAGS
        )

    blocks = [block for block in page.blocks if not is_menu(block)]
    in_record = _flag_record_elements(page, template)
    if any(
        not in_record[block.element] and block.token not in template for block in blocks
    ):
        blocks = [block for block in blocks if not in_record[block.element]]
    for landmark in ("main", "article"):
        landmark_blocks = [
            block for block in blocks if getattr(elements[block.element], landmark)
        ]
        # Trust the page's semantic markup unless it covers only a small fraction of a long text.
        if landmark_blocks and 10 * _total_text_length(
            landmark_blocks
        ) + 500 >= _total_text_length(blocks):
            blocks = landmark_blocks

    body_blocks = [block for block in blocks if not elements[block.element].header]
    main = _find_main_element(
        page,
        [block for block in body_blocks if block.token not in template] or body_blocks,
        template,
    )
    # A header inside the article contains the headline, whereas a page-level header contains the site name.
    is_whole_page = elements[main].tag in ("", "html", "body")
    in_main = [main == 0]
    for index, element in enumerate(elements[1:], 1):
        is_site_header = is_whole_page and element.header and not element.article
        in_main.append(
            (index == main or in_main[element.parent]) and not is_site_header
        )
    blocks = [block for block in blocks if in_main[block.element]]
    slot_blocks = [block for block in blocks if block.token not in template]
    # If a host's pages are duplicates of one article, that article looks like template text but must still be kept.
    element_members = filter(
        None,
        (
            template.get(elements[index].role)
            for index in {block.element for block in blocks}
        ),
    )
    is_duplicate = _total_text_length(blocks) - _total_text_length(
        slot_blocks
    ) > _COPIED_SHARE * max(
        _total_text_length(blocks), sum(member.chars for member in element_members)
    )
    return blocks if is_duplicate else slot_blocks


def main_text(page: Page, template: Template) -> str:
    """Return the text in the slots of a page's article, one block per line."""
    rare_tokens = {token for token, member in template.items() if member.rare}
    blocks = _extract_article_blocks(
        page,
        (
            {token: template[token] for token in template.keys() - rare_tokens}
            if rare_tokens
            else template
        ),
    )
    if rare_tokens:
        # Duplicates of an article with an unusual tag also form a rare class, but it fills the host's regular slots.
        rare_slot_chars = _total_text_length(
            [
                block
                for block in blocks
                if block.token in rare_tokens
                and page.elements[block.element].role not in rare_tokens
            ]
        )
        if rare_slot_chars <= _COPIED_SHARE * (
            rare_slot_chars
            + _total_text_length(
                [block for block in blocks if block.token not in rare_tokens]
            )
        ):
            blocks = _extract_article_blocks(page, template)
    return "\n".join(block.text for block in blocks)


def _build_equivalence_classes(
    tokenised: DataFrame, hosts: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return one row per equivalence class of frequent tokens, with its ``members`` sorted by average position.

    A class must contain an end tag (a negative token), because text tokens that co-occur only with each other
    indicate a duplicated article.
    """
    occurrences = tokenised.selectExpr(
        "host", "weight", "posexplode(arrays_zip(token, n, chars)) AS (place, it)"
    )
    token_stats = occurrences.groupBy("host", "it.token").agg(
        F.expr(
            "xxhash64(sum(it.n * (weight & 1048575)), sum(it.n * shiftright(weight, 44)), count(*)) AS vector"
        ),
        F.expr("count(*) AS pages"),
        F.expr("max(it.n) > 1 AS repeats"),
        F.expr("sum(place) AS place"),
        F.expr("sum(it.chars) div sum(it.n) AS chars"),
    )
    frequent_tokens = lookup_join(
        token_stats.filter(F.col("pages") >= min_pages), hosts, ["host"], "count"
    )
    return (
        frequent_tokens.withColumn(
            "rare", F.col("pages") < min_share * F.col("host_pages")
        )
        .groupBy("host", "vector", "pages", "repeats", "rare")
        .agg(F.expr("sort_array(collect_list(struct(place, token, chars))) AS members"))
        .filter("exists(members, member -> member.token < 0)")
    )


def _join_token_table(
    rows: DataFrame, table: DataFrame, on: list[str], salt_col: str
) -> DataFrame:
    """Left join ``table``, using a broadcast join if it is small and a salted join otherwise.

    Each entry in ``table`` contains ``tokens`` tokens and matches ``count`` rows.
    """
    table = stored(table)
    if (table.agg(F.sum("tokens")).first()[0] or 0) <= BROADCAST_TOKENS:
        return rows.join(F.broadcast(table.drop("tokens", "count")), on, "left")
    table = table.withColumn("lanes", F.expr(f"ceil(count / {_PAGES_PER_LANE})"))
    replicated_table = table.withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    ).drop("tokens", "count", "lanes")
    salted_rows = lookup_join(
        rows, table.select(*on, "count", "lanes"), on, "count"
    ).withColumn("lane", F.pmod(salt_col, "lanes"))
    return salted_rows.join(replicated_table, [*on, "lane"], "left")


def _with_template(
    rows: DataFrame, classes: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Add each layout's ``template`` to ``rows``, which must have ``layout`` and ``weight`` columns.

    The template is encoded as a flat array in which each token is followed by its :class:`ClassMember` fields.
    """
    layout_tags = layouts.selectExpr(
        "host", "layout", "count", "explode(skeleton) AS tag"
    )
    tagged_classes = classes.selectExpr(
        "*", "array_min(members.token) AS tag", "size(members) AS tokens"
    )
    classes_with_counts = tagged_classes.join(
        layout_tags.groupBy("host", "tag").count(), ["host", "tag"]
    )
    layout_classes = _join_token_table(
        layout_tags, classes_with_counts, ["host", "tag"], "layout"
    ).filter("members IS NOT NULL")
    member_sql = "array(it.token, vector, place, size(members), pages, bigint(repeats), it.chars, bigint(rare))"
    encoded_template = F.expr(
        f"flatten(collect_list(flatten(transform(members, (it, place) -> {member_sql})))) AS template"
    )
    templates = layout_classes.groupBy("layout", "count").agg(
        encoded_template, F.expr("sum(size(members)) AS tokens")
    )
    return _join_token_table(rows, templates, ["layout"], "weight")


def _filter_valid_classes(
    tokenised: DataFrame, classes: DataFrame, layouts: DataFrame
) -> DataFrame:
    @F.arrow_udf("array<long>")
    def find_violations(
        layouts: pa.Array, encoded_templates: pa.Array, sequences: pa.Array
    ) -> pa.Array:
        pages = zip(sequences, _decode_templates(layouts, encoded_templates))
        page_violations = [
            list(find_template_violations(tokens.values.to_numpy().tolist(), template))
            for tokens, template in pages
        ]
        return pa.array(page_violations, pa.list_(pa.int64()))

    pages_with_template = _with_template(tokenised, classes, layouts)
    violations = pages_with_template.select(
        "host",
        F.explode_outer(find_violations("host", "template", "sequence")).alias(
            "vector"
        ),
    )
    classes_with_counts = classes.join(
        violations.groupBy("host", "vector").count(), ["host", "vector"], "left"
    )
    return classes_with_counts.filter(
        F.coalesce("count", F.lit(0)) <= _MAX_VIOLATION_RATE * F.col("pages")
    ).drop("count")


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.1,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each full page's article: one line per block, with whitespace collapsed.

    A token can be part of a template if it appears on at least ``min_pages`` pages of its host, regardless of host
    size. Text on less than ``min_share`` of the host's pages is treated as a duplicated article if it fills the slots
    of the other pages. If a host has no template, extraction uses only the page's own markup and text. Pages without
    a host are grouped as one host. Null pages, empty pages and pages without an article produce an empty string.
    Duplicate rows produce identical text.
    """
    rows = pack_columns(
        pages, host=F.xxhash64(url_host(url)), weight=F.xxhash64(url, html)
    )
    html_bytes = to_utf8_bytes(F.col("row")[html])
    tokenise = F.arrow_udf(
        _tokenise,
        "sequence array<long>, token array<long>, n array<long>, chars array<long>",
    )
    tokenised = rows.select(
        "host", "weight", tokenise(html_bytes).alias("page")
    ).select("host", "weight", "page.*")
    end_tags = F.expr("sort_array(filter(token, it -> it < 0))")
    tokenised = stored(tokenised.withColumn("layout", F.xxhash64("host", end_tags)))
    layouts = stored(
        tokenised.groupBy("host", "layout", end_tags.alias("skeleton")).count()
    )
    hosts = stored(
        tokenised.groupBy("host").count().withColumn("host_pages", F.col("count"))
    )
    classes = stored(_build_equivalence_classes(tokenised, hosts, min_pages, min_share))
    valid_classes = stored(_filter_valid_classes(tokenised, classes, layouts))
    page_layouts = stored(
        tokenised.groupBy("host", "weight").agg(
            F.expr("min(layout) layout"), F.expr("count(*) count")
        )
    )
    rows = lookup_join(rows, page_layouts, ["host", "weight"], "count")

    @F.arrow_udf("string")
    def extract_text(
        layouts: pa.Array, encoded_templates: pa.Array, sources: pa.Array
    ) -> pa.Array:
        parsed_pages = (
            parse_page(source.as_py().decode(errors="replace")) for source in sources
        )
        return pa.array(
            list(
                map(
                    main_text,
                    parsed_pages,
                    _decode_templates(layouts, encoded_templates),
                )
            ),
            pa.string(),
        )

    return unpack_columns(
        _with_template(rows, valid_classes, layouts),
        text=extract_text("layout", "template", html_bytes),
    )
