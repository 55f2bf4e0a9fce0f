"""Sample documents so that sources, languages and topics get target shares of the tokens.

Iterative proportional fitting rakes the chance of every cell (one source, one
language, one topic) until each marginal meets its target.  Chances stop at 1,
so nothing is repeated; where a group has too few tokens for its share, all of
it is taken.  Values without a target form one group, so the number of cells
depends on the targets and not on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"
Targets = dict[str, dict[str, float]]


def topic_of(text: Column, terms: dict[str, list[str]]) -> Column:
    """The first topic of which a term occurs in the text; else ``other``."""
    topic = F.lit(OTHER)
    for name, words in reversed(terms.items()):
        found = F.contains(text, F.lit(words[0]))
        for word in words[1:]:
            found |= F.contains(text, F.lit(word))
        topic = F.when(found, name).otherwise(topic)
    return topic


def word_count(text: Column) -> Column:
    """Words by their spaces and line ends; 0 for null and empty texts."""
    breaks = F.length(text) - F.length(F.translate(text, " \n", ""))
    return F.when(F.length(text) > 0, breaks + 1).otherwise(0).cast("long")


def rake(cells: dict[tuple[str, ...], int], targets: list[dict[str, float]], keep: float,
         rounds: int = 500, tolerance: float = 1e-6) -> dict[tuple[str, ...], float]:
    """The chance to take a document of each cell, given the cells' tokens.

    ``targets`` has the shares of each dimension's groups; what is left of 1 is
    for ``OTHER``.  Where nothing is left, ``OTHER`` keeps its own share of the
    tokens and the targets divide the rest, so that no document is shut out for
    a value that nobody listed.  In all, a share ``keep`` of the tokens is taken.
    """
    chances = dict.fromkeys(cells, keep)
    total = sum(cells.values())
    wanted_total = keep * total
    for _ in range(rounds):
        furthest = 0.0
        for dimension, shares in enumerate(targets):
            held: dict[str, float] = {}
            for cell, tokens in cells.items():
                held[cell[dimension]] = held.get(cell[dimension], 0.0) + tokens * chances[cell]
            goals = {group: shares.get(group, 0.0) for group in held}
            if OTHER in held and OTHER not in shares:
                goals[OTHER] = 1 - sum(shares.values())
                if goals[OTHER] < 1e-9:
                    own = sum(tokens for cell, tokens in cells.items() if cell[dimension] == OTHER)
                    listed = sum(goals[group] for group in held if group != OTHER)
                    goals[OTHER] = listed * own / (total - own) if listed and total > own else 1.0
            scale = sum(goals.values()) or 1.0  # groups without documents leave their share to the others
            for cell in cells:
                group = cell[dimension]
                if held[group]:
                    chance = min(1.0, chances[cell] * goals[group] / scale * wanted_total / held[group])
                    furthest = max(furthest, abs(chance - chances[cell]))
                    chances[cell] = chance
        if furthest < tolerance:
            break
    return chances


def mixing_chances(docs: DataFrame, columns: dict[str, Column], tokens: Column, targets: Targets, keep: float) -> Column:
    """An expression over ``docs`` for the chance to take each document.

    ``columns`` gives each dimension of ``targets`` as an expression; null
    values belong to ``OTHER``.
    """
    groups = [
        F.when(columns[name].isin(*shares), columns[name]).otherwise(OTHER).alias(f"group_{k}")
        for k, (name, shares) in enumerate(targets.items())
    ]
    rows = docs.select(*groups, tokens.alias("tokens")).groupBy(*(f"group_{k}" for k in range(len(groups)))).agg(
        F.sum("tokens").alias("tokens")).collect()
    chances = rake({tuple(r[:-1]): r.tokens or 0 for r in rows}, list(targets.values()), keep)
    if not chances:
        return F.lit(keep)
    known = F.create_map(*(F.lit(x) for cell, chance in chances.items() for x in ("\n".join(cell), chance)))
    return F.element_at(known, F.concat_ws("\n", *groups))


def taken(doc_id: Column, chance: Column, seed: int = 0) -> Column:
    """Whether a document is in the sample: the same for a ``doc_id`` in every run."""
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return draw < chance


def mixed_sample(docs: DataFrame, terms: dict[str, list[str]], targets: Targets, keep: float, seed: int = 0) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, the
    ``chance`` to take it, and whether it is ``taken``.

    Null and empty texts have no tokens and are taken by their cell's chance.
    Rows that repeat an id are taken or left together.
    """
    text = F.col("text").cast("string")
    topic = F.coalesce(topic_of(text, terms), F.lit(OTHER))
    columns = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    chance = mixing_chances(docs, columns, word_count(text), targets, keep)
    return docs.select("doc_id", "source", "lang", topic.alias("topic"), word_count(text).alias("n_tokens"),
                       chance.alias("chance"), taken(F.col("doc_id"), chance, seed).alias("taken"))


def with_mixture(docs: DataFrame, terms: dict[str, list[str]], targets: Targets, keep: float, seed: int = 0) -> DataFrame:
    """The documents of ``docs`` that are in the sample, with all their columns."""
    columns = {"source": F.col("source"), "lang": F.col("lang"),
               "topic": F.coalesce(topic_of(F.col("text").cast("string"), terms), F.lit(OTHER))}
    chance = mixing_chances(docs, columns, word_count(F.col("text").cast("string")), targets, keep)
    return docs.where(taken(F.col("doc_id"), chance, seed))
