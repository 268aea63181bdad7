"""Parser for SPDX license expressions in source files, such as ``MIT OR Apache-2.0``."""

import re
from collections import deque
from collections.abc import Iterator

from stayscope.llm.license_templates import FAMILIES
from stayscope.session import register_pickle_by_value

register_pickle_by_value(__name__)

SPDX_TAG = "SPDX-License-Identifier:"
# Real expressions never nest deeper, and the limit stops crafted input from overflowing the stack.
MAX_DEPTH = 20

_NAME = r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?"
_TERM = rf"[( ]*+{_NAME}(?: *\))*"
_EXPRESSION = re.compile(
    rf"{SPDX_TAG}[ \t]*+({_TERM}(?: +(?:AND|OR|WITH) {_TERM})*)", re.IGNORECASE
)
_TOKEN = re.compile(rf"[()]|(?P<name>{_NAME})(?: +WITH +{_NAME})?", re.IGNORECASE)
_KNOWN_LICENSES = {
    name.lower(): (name, rank)
    for rank, names in enumerate(FAMILIES.values())
    for name in names
}


def _resolve_license(token: re.Match) -> tuple[str, int]:
    """Return a token's license id, without its version range suffix, and its restrictiveness rank.

    Unknown licenses rank as the most restrictive.
    """
    name = re.sub(r"(\+|-only|-or-later)$", "", token["name"])
    return _KNOWN_LICENSES.get(name.lower(), (name, len(FAMILIES)))


def _parse_least_restrictive(tokens: deque[re.Match], depth: int = 0) -> list[re.Match]:
    """Consume tokens up to the closing parenthesis and return the least restrictive option."""
    options = [[]]
    while tokens and (token := tokens.popleft())[0] != ")":
        if token[0].upper() == "OR":
            options.append([])
        elif token[0] == "(":
            options[-1] += (
                _parse_least_restrictive(tokens, depth + 1) if depth < MAX_DEPTH else []
            )
        elif token[0].upper() != "AND":
            options[-1].append(token)
    return min(
        options,
        key=lambda option: max((_resolve_license(t)[1] for t in option), default=0),
    )


def parse_license_tags(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield each tagged license, its span, and whether the least restrictive option includes it."""
    for expression in _EXPRESSION.finditer(text):
        tokens = list(_TOKEN.finditer(text, *expression.span(1)))
        selected_starts = {
            token.start() for token in _parse_least_restrictive(deque(tokens))
        }
        for token in tokens:
            if token["name"] and token[0].upper() not in ("AND", "OR"):
                yield _resolve_license(token)[
                    0
                ], *token.span(), token.start() in selected_starts
