"""Extract features for HTML blocks from their text, ancestor tags and position in the page.

Class names are unreliable, and many sites have no informative ones. Most features therefore come
from the DOM structure: where the body text is concentrated, where a block lies relative to it, and
whether the block belongs to a list of repeated records such as comments or teasers.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from fieldtoll.llm.html_blocks import (
    BLOCK_TAGS,
    CONTENT_CUES,
    HEADINGS,
    BOILERPLATE_CUES,
    Block,
    Context,
)

# Elements that continue their parent's text flow rather than start a separate container.
_FLOW_TAGS = HEADINGS.union(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())


@dataclass(eq=False, repr=False)
class _Node:
    """A DOM element that contains text, with its statistics and structural annotations."""

    context: Context
    parent: _Node | None = None
    # First and last block index, total character count and non-link character count.
    first: float = math.inf
    last: int = -1
    size: int = 0
    prose: float = 0
    # Block, character and non-link character counts excluding nested containers, followed by the
    # non-link character count of direct child containers that have no cue.
    own_blocks: int = 0
    own_size: int = 0
    own_prose: float = 0
    boxed_prose: float = 0
    # Whether the node has its own `h1`, and whether its subtree has an `h1` or a content cue.
    has_headline: bool = False
    is_titled: bool = False
    has_content: bool = False
    # Whether the node is, or is inside, one of several similar multi-block siblings.
    in_record: bool = False
    # `cue` is "c" for content or "s" for boilerplate; `cues` has the last two from the root down.
    cue: str = ""
    cues: str = ""
    zone: str = "page"
    # The ancestor-or-self that is a direct child of the zone's root node.
    branch: _Node | None = None


def extract_block_features(blocks: list[Block]) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and whether it shares a parent with the previous block."""
    if not blocks:
        return [], []
    nodes = _build_nodes(blocks)
    body = _find_main_body(list(nodes.values()))
    headline = _find_headline(blocks, body)
    _assign_zones(list(nodes.values()), body, headline)
    has_content_cue = any(node.cues.endswith("c") for node in nodes.values())
    candidate_chars = sum(
        len(text) * (1 - link_density)
        for text, link_density, context in blocks
        if not nodes[context].cues.endswith("s")
    )
    body_share_bucket = int(4 * min(1, 1.05 * body.prose / max(candidate_chars, 1)))
    features = []
    sibling_flags = []
    previous_parent = None
    for position, (text, link_density, context) in enumerate(blocks):
        node = nodes[context]
        cues = node.cues or ("outside" if has_content_cue else "unmarked")
        side = (
            "before"
            if position < body.first
            else "after" if position > body.last else "in"
        )
        zone = f"{node.zone} {side}"
        branch = node.branch or node
        branch_type = _classify_branch(node)
        is_boilerplate = node.cues.endswith("s")
        shape = f"{branch_type} links={branch.prose < branch.size} closes={branch.last >= body.last}"
        features.append(
            [
                *sorted(context.names & BLOCK_TAGS & (CONTENT_CUES | BOILERPLATE_CUES)),
                f"cues={cues}",
                f"surroundings={is_boilerplate}",
                f"tag={context.tag} branch={branch_type}",
                f"headline={position == headline} alone={branch.first == branch.last}",
                f"headline={position == headline} cues={cues}",
                f"headline={position == headline} zone={zone}",
                f"zone={zone}",
                f"zone={zone} body={body.context.tag == 'article'}",
                f"zone={zone} branch={branch_type} surroundings={is_boilerplate}",
                f"above headline={headline is not None and position < headline}",
                f"zone={node.zone} branch={shape}",
                f"branch={branch_type} links={round(3 * (1 - branch.prose / branch.size))}",
                f"zone={node.zone} length={min(len(text).bit_length() // 2, 4)}",
                f"zone={node.zone} share={body_share_bucket} surroundings={is_boilerplate}",
                f"zone={node.zone} links={round(3 * link_density)}",
                f"sentence={text[-1] in '.!?。'}",
                f"copyright={'©' in text}",
            ]
        )
        sibling_flags.append(int(position > 0 and context.parent is previous_parent))
        previous_parent = context.parent
    return features, sibling_flags


def _classify_branch(part: _Node) -> str:
    """Classify a node's branch as text flow, a container, a repeated record or a record list."""
    if part.branch is None:
        return f"whole {part.zone}"
    if part.branch.context.tag in _TABLE_TAGS:
        return "flow"
    if part.in_record and not part.branch.in_record:
        return "list" if _is_paragraph_like(part.branch) else "records"
    if _is_paragraph_like(part.branch):
        return "flow"
    return "section" if part.branch.in_record else "box"


def _build_nodes(blocks: list[Block]) -> dict[Context, _Node]:
    """Build nodes for the blocks' elements and all their ancestors, ordered parents first."""
    unsorted_nodes: dict[Context, _Node] = {}
    for position, (text, link_density, block_context) in enumerate(blocks):
        context = block_context
        while context and context not in unsorted_nodes:
            unsorted_nodes[context], context = _Node(context), context.parent
        node = unsorted_nodes[block_context]
        node.first, node.last = min(node.first, position), position
        node.own_blocks += 1
        node.size = node.own_size = node.size + len(text)
        node.prose = node.own_prose = node.prose + len(text) * (1 - link_density)
    nodes = dict(sorted(unsorted_nodes.items(), key=lambda entry: entry[0].number))
    for context, node in reversed(nodes.items()):
        node.cue = _get_cue(context)
        node.has_headline |= context.tag == "h1"
        node.is_titled |= node.has_headline
        node.has_content |= node.cue == "c"
        if parent := nodes.get(context.parent):
            node.parent = parent
            parent.first, parent.last = min(parent.first, node.first), max(
                parent.last, node.last
            )
            parent.size += node.size
            parent.prose += node.prose
            parent.is_titled |= node.is_titled
            parent.has_content |= node.has_content
            if _is_paragraph_like(node) or _is_title(node):
                parent.own_blocks += node.own_blocks
                parent.own_size += node.own_size
                parent.own_prose += node.own_prose
                parent.has_headline |= node.has_headline
            elif not node.cue:
                parent.boxed_prose += node.own_prose
    _mark_repeated_records(list(nodes.values()))
    return nodes


def _get_cue(context: Context) -> str:
    if context.words & BOILERPLATE_CUES and context.tag != "main":
        return "s"
    return "c" if context.words & CONTENT_CUES else ""


def _is_paragraph_like(part: _Node) -> bool:
    """Return whether a node is a non-boilerplate flow element or a bare single-block `div`."""
    is_bare_div = part.first == part.last and part.context.words == {"div"}
    return part.cue != "s" and (part.context.tag in _FLOW_TAGS or is_bare_div)


def _sibling_group_key(part: _Node) -> tuple:
    return part.parent, part.context.words


def _mark_repeated_records(nodes: list[_Node]) -> None:
    excluded_tags = _TABLE_TAGS | _FLOW_TAGS - {"li"} | {"section"}
    candidates = {
        node
        for node in nodes
        if node.last > node.first and node.context.tag not in excluded_tags
    }
    candidates |= {
        node for node in nodes if node.context.tag == "article" and not node.is_titled
    }
    group_sizes = Counter(map(_sibling_group_key, candidates))
    for node in nodes[1:]:
        node.in_record = node.parent.in_record or (
            node in candidates and group_sizes[_sibling_group_key(node)] > 1
        )


def _find_main_body(nodes: list[_Node]) -> _Node:
    """Return the node with the most non-link text of its own, weighted by cues and structure."""
    weights, in_content = {None: 1.0}, {None: False}
    for node in nodes:
        weights[node] = weights[node.parent] * (
            0.02 if node.cue == "s" and not _may_wrap_content(node) else 1
        )
        weights[node] *= 0.4 if node.cue == "s" else 1
        in_content[node] = in_content[node.parent] or node.cue == "c"

    def score(part: _Node) -> float:
        is_article = part.context.tag == "article" and not part.in_record
        non_link_ratio = (part.own_prose + 1) / (part.own_size + 1)
        is_headed_prose = part.has_headline and non_link_ratio > 0.75
        prose_chars = part.own_prose + part.boxed_prose * (
            is_article or is_headed_prose or part.cue == "c"
        )
        cue_score = 0 if part.in_record else in_content[part] + (part.cue == "c")
        boost = 1 + 2 * cue_score + 3 * is_article + 3 * is_headed_prose
        return (
            (prose_chars * max(part.own_blocks, 1)) ** (1 / 3)
            * weights[part]
            * boost
            * non_link_ratio**3
        )

    return max(
        (
            node
            for node in nodes
            if not _is_paragraph_like(node) and not _is_title(node)
        ),
        key=score,
    )


def _is_title(part: _Node) -> bool:
    """Return whether a node is a container that wraps only a headline."""
    is_headline_only = (
        part.is_titled and part.first == part.last and part.parent is not None
    )
    return is_headline_only and (
        _get_cue(part.parent.context) == "c" if part.cue == "s" else not part.cue
    )


def _may_wrap_content(part: _Node) -> bool:
    """Return whether a node holds enough to be a content wrapper despite a boilerplate cue."""
    is_container = part.context.tag in (
        "article",
        "div",
        "form",
        "section",
        "table",
        "td",
    )
    num_blocks = part.last - part.first + 1
    has_story = part.is_titled and (part.has_content or num_blocks > 2)
    return is_container and (
        has_story or part.context.tag == "form" and (part.has_content or num_blocks > 2)
    )


def _find_headline(blocks: list[Block], body: _Node) -> int | None:
    """Return the index of the body's first `h1`, else of a heading at or just before its start."""
    tags = [block.context.tag for block in blocks]
    if "h1" in tags[body.first : body.last + 1]:
        return tags.index("h1", body.first)
    nearby_positions = range(body.first, max(body.first - 4, -1), -1)
    headings = [
        position for position in nearby_positions if tags[position] in ("h1", "h2")
    ]
    return min(headings, key=tags.__getitem__, default=None)


def _assign_zones(nodes: list[_Node], body: _Node, headline: int | None) -> None:
    """Set each node's `zone`: body, similar sibling ("twin"), enclosing article/story, or page."""
    body_path = [body]
    while body_path[-1].parent:
        body_path.append(body_path[-1].parent)
    headline_container = next(
        node for node in body_path if headline is None or node.first <= headline
    )
    story = next(
        (node for node in body_path if node.context.tag == "article"),
        headline_container,
    )
    wrappers = {node for node in body_path[1:] if 2 * node.prose > body_path[-1].prose}
    wrappers.update(filter(_may_wrap_content, body_path))
    for node in nodes:
        parent = node.parent or node
        cue = "" if node.cue == "s" and node in wrappers else node.cue
        node.cues = parent.cues if parent.cues.endswith(cue) else parent.cues[-1:] + cue
        if node is body:
            node.zone = "body"
        elif (
            _sibling_group_key(node) == _sibling_group_key(body)
            and not body.has_headline
        ):
            node.zone = "twin"
        elif node is story and node.parent:
            node.zone = "article" if node.context.tag == "article" else "story"
        elif node.parent:
            node.zone, node.branch = parent.zone, parent.branch or node
