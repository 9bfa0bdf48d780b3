"""Shunting-yard parser and evaluator for SPDX expressions such as `MIT OR (GPL-2.0+ WITH Classpath-exception-2.0)`."""

import re
from collections.abc import Collection
from typing import NamedTuple

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?)")


class LicenceTerms(NamedTuple):
    """The licences referenced by an expression, and whether the allowlist satisfies it."""

    labels: set[str]
    permitted: bool


def licence_label(identifier: str) -> str:
    """Normalise an SPDX identifier to a short label: `GPL-3.0-or-later` to `gpl-3`, `CC-BY-NC-4.0` to `cc-by-nc`."""
    label = re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier.lower(), count=1)
    return re.sub(r"-[\d.]+$", "", label) if label.startswith(("cc-", "cc0")) else label


def to_postfix(text: str, start: int = 0) -> list[str] | None:
    """Parse the expression at `start` into lowercase postfix tokens, or return None if it is malformed.

    Parsing stops at the end of the line or at input that cannot continue the expression, such as a comment terminator.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN.match(text, start):
        token, start = match[1].lower(), match.end()
        if expects_operand:
            if token == ")" or token in _PRECEDENCE:
                return None
            if token == "(":
                operator_stack.append(token)
                depth += 1
            else:
                output.append(token)
                expects_operand = False
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    return None if expects_operand or depth else output + operator_stack[::-1]


def evaluate(postfix: list[str], allowed: Collection[str]) -> LicenceTerms | None:
    """Evaluate a postfix expression against `allowed`. OR requires one allowed operand and AND requires both.

    A licence with an exception is allowed if the licence is, or if `allowed` lists `<label> with <exception>`.
    Return None if the operands of WITH are not a single licence and an exception.
    """
    labels, stack = [], []
    for token in postfix:
        if token not in _PRECEDENCE:
            labels.append(licence_label(token))
            stack.append((labels[-1] in allowed, token))
            continue
        (right, exception), (left, licence) = stack.pop(), stack.pop()
        if token == "with":
            if licence is None or exception is None:
                return None
            labels.pop()
            stack.append((left or f"{labels[-1]} with {exception}" in allowed, None))
        else:
            stack.append((left and right if token == "and" else left or right, None))
    return LicenceTerms(set(labels), stack[0][0])
