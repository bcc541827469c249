"""Required literals of dictionary patterns, used as a cheap prefilter.

A text can only match ``\\bpython\\b`` if it contains ``python``; testing that
with a plain substring search first lets Spark skip the regular expression
for most (posting, term) pairs.  The analysis is deliberately conservative:
it only reads the literal run at the start of each top-level alternative
(after leading ``\\b``), and gives up (returns ``None``, meaning "no
prefilter") on anything it does not understand, so the prefilter never
changes a result.
"""

from __future__ import annotations

# Characters that end a literal run in a Java regular expression.
_SPECIAL = set("\\.^$|?*+()[]{}")
# Quantifiers that make the preceding character optional.
_OPTIONAL = set("?*{")


def top_level_alternatives(pattern: str) -> list[str]:
    """``pattern`` split on ``|`` outside groups, classes and escapes."""
    parts, current, depth, in_class, i = [], "", 0, False, 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\":
            current += pattern[i : i + 2]
            i += 2
            continue
        if in_class:
            in_class = c != "]"
        elif c == "[":
            in_class = True
        elif c == "(":
            depth += 1
        elif c == ")":
            depth -= 1
        elif c == "|" and depth == 0:
            parts.append(current)
            current = ""
            i += 1
            continue
        current += c
        i += 1
    parts.append(current)
    return parts


def leading_literal(alternative: str) -> str | None:
    """The literal every match of ``alternative`` starts with, or None."""
    while alternative.startswith("\\b"):
        alternative = alternative[2:]
    run = ""
    for c in alternative:
        if c in _SPECIAL:
            if c in _OPTIONAL:
                run = run[:-1]
            break
        run += c
    return run or None


def required_literals(pattern: str | None) -> list[str] | None:
    """Literals of which every match contains at least one, or None."""
    if not pattern:
        return None
    literals = [leading_literal(a) for a in top_level_alternatives(pattern)]
    if any(lit is None for lit in literals):
        return None
    return sorted(set(literals))
