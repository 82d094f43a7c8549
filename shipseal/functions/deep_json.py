"""JSON decoding with no nesting depth limit, for the few inputs that must be parsed in Python."""

import json
import re
from collections.abc import Callable

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]', re.DOTALL)


def loads(text: str, parse_int: Callable[[str], object]) -> object:
    """Parse ``text`` as strict JSON, raising ValueError if it is invalid.

    If the standard decoder hits the recursion limit, each array and object is decoded separately, with NaN
    placeholders for its nested containers.
    """
    pending_children = []

    def resolve_placeholder(constant: str) -> object:
        if not pending_children:
            raise ValueError(f"{constant} is not JSON")
        return pending_children.pop()

    def decode(chunks: list[str], children: list[object], suffix: str) -> object:
        pending_children.extend(reversed(children))
        return decoder.decode("".join(chunks) + suffix)

    decoder = json.JSONDecoder(parse_int=parse_int, parse_constant=resolve_placeholder)
    try:
        return decoder.decode(text)
    except RecursionError:
        stack, position = [([], [])], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            stack[-1][0].append(f"{text[position : token.start()]} NaN ")
            stack.append(([], []))
            position = token.start()
        elif token[0] in "]}" and len(stack) > 1:
            value = decode(*stack.pop(), text[position : token.end()])
            position = token.end()
            stack[-1][1].append(value)
    return decode(*stack.pop(), text[position:])
