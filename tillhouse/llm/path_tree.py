"""Build a host's path template tree by merging statistically similar branches and smoothing their bad-page rates."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

# Critical value at the 1% significance level for the G-test that two branches have the same bad-page rate.
G_TEST_THRESHOLD = 6.635
PRIOR_PAGES = 4.0
PRIOR_BAD_SHARE = 0.2
# Groups with more segments are written as a wildcard. This shortens the pattern without affecting classification.
MAX_LISTED_SEGMENTS = 32

WILDCARD_SEGMENT = "*"
# Terminates every path, so a directory's own pages are scored separately from those below. No segment contains a slash.
END_OF_PATH = "/"


@dataclass
class Branch:
    """A tree node for a path segment (the first one, if merged), with the labelled page counts of its subtree."""

    segment: str
    bad: int = 0
    good: int = 0
    children: dict[str, "Branch"] = field(default_factory=dict)
    paths: list[Sequence[str]] = field(default_factory=list)

    def absorb(self, other: "Branch") -> None:
        """Merge ``other`` into this branch in place, recursively combining children with the same segment."""
        for target, source in list(self._in_common(other)):
            target.bad += source.bad
            target.good += source.good
            target.paths += source.paths
            for segment, child in source.children.items():
                target.children.setdefault(segment, child)

    def resembles(self, other: "Branch") -> bool:
        """Return whether the G-test finds no significant difference at this node or any shared descendant."""
        return all(
            _g_statistic(left, right) <= G_TEST_THRESHOLD
            for left, right in self._in_common(other)
        )

    def _in_common(self, other: "Branch") -> Iterator[tuple["Branch", "Branch"]]:
        stack = [(self, other)]
        while stack:
            left, right = stack.pop()
            yield left, right
            stack += [
                (left.children[name], child)
                for name, child in right.children.items()
                if name in left.children
            ]


@dataclass(frozen=True)
class Template:
    """A leaf of the merged tree, with its pattern, matching paths and smoothed bad-page rate."""

    pattern: str
    paths: list[Sequence[str]]
    n_labelled: int
    bad_share: float


def learn_templates(
    paths: Iterable[tuple[Sequence[str], int, int]],
    depth: int = 0,
    pattern: str = "",
    prior: float = PRIOR_BAD_SHARE,
    n_parent_labels: int = 0,
) -> Iterator[Template]:
    """Learn a host's templates from its generalised paths, given as ``(segments, bad count, good count)``.

    Each branch's bad-page rate is smoothed towards its parent's. A branch with exactly the same labelled pages as its
    parent adds no evidence and inherits the parent's rate.

    To learn a single subtree, pass its ``depth`` and ``pattern``, and its parent's rate and labelled page count.
    """
    root = Branch("")
    for segments, n_bad, n_good in paths:
        node = Branch(END_OF_PATH, n_bad, n_good, paths=[segments])
        for segment in reversed(["", *segments[depth:]]):
            node = Branch(segment, n_bad, n_good, {node.segment: node})
        root.absorb(node)

    stack = [(root, pattern, prior, n_parent_labels)]
    while stack:
        branch, pattern, prior, n_parent_labels = stack.pop()
        n_labels = branch.bad + branch.good
        rate = (
            prior
            if n_labels == n_parent_labels
            else (branch.bad + PRIOR_PAGES * prior) / (n_labels + PRIOR_PAGES)
        )
        if branch.paths:
            yield Template(pattern or "/", branch.paths, n_labels, rate)
        siblings = sorted(
            branch.children.values(),
            key=lambda child: (-child.bad - child.good, child.segment),
        )
        for _, group, name in merge_siblings(siblings):
            if name is not None:
                stack.append(
                    (
                        group,
                        pattern if name == END_OF_PATH else f"{pattern}/{name}",
                        rate,
                        n_labels,
                    )
                )


def merge_siblings(
    siblings: Iterable[Branch],
) -> Iterator[tuple[str, Branch, str | None]]:
    """Greedily merge each branch into the closest statistically similar group. Unlabelled branches are not merged.

    ``siblings`` must be sorted by label count, descending. Only the groups are kept in memory, so it may be a stream.
    Yields ``(segment, group, name)`` for each branch. A group's first segment is yielded with the group's name once
    the group is complete; the others have no name. Wildcards after the first are numbered: ``*``, ``*2``, ``*3``.
    """
    groups: list[Branch] = []
    members: dict[str, list[str]] = {}
    wildcards: dict[str, str] = {}
    for branch in siblings:
        group = branch
        if branch.segment == END_OF_PATH or branch.bad + branch.good == 0:
            yield branch.segment, group, branch.segment
        elif candidates := [other for other in groups if other.resembles(branch)]:
            group = min(candidates, key=lambda other: _g_statistic(other, branch))
            group.absorb(branch)
            if len(members[group.segment]) <= MAX_LISTED_SEGMENTS:
                members[group.segment].append(branch.segment)
            yield branch.segment, group, None
        else:
            groups.append(branch)
            members[branch.segment] = [branch.segment]
        if branch.segment == WILDCARD_SEGMENT:
            wildcards[group.segment] = WILDCARD_SEGMENT

    for group in groups:
        names = sorted(members[group.segment])
        if len(names) > MAX_LISTED_SEGMENTS:
            name = wildcards.setdefault(
                group.segment,
                f"{WILDCARD_SEGMENT}{len(wildcards) + 1 if wildcards else ''}",
            )
        else:
            name = names[0] if len(names) == 1 else f"({'|'.join(names)})"
        yield group.segment, group, name


def _g_statistic(left: Branch, right: Branch) -> float:
    def log_likelihood(*counts: int) -> float:
        return sum(count * math.log(count / sum(counts)) for count in counts if count)

    unpooled = log_likelihood(left.bad, left.good) + log_likelihood(
        right.bad, right.good
    )
    return 2 * (unpooled - log_likelihood(left.bad + right.bad, left.good + right.good))
