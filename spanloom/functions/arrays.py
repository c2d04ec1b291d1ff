"""Spark SQL expression builders for arrays, maps and vectors."""

from spanloom.functions.evaluation import let


def exclusive_prefix_sums(numbers: str, block_size: int = 256) -> str:
    """Return the sum of the preceding elements for each element of an integer array.

    Adds block totals and a remainder, because an appending fold would copy its array at every step.
    """

    def sum_array(array: str) -> str:
        return f"aggregate({array}, 0, (a, b) -> a + b)"

    block_sum = sum_array(f"slice(numbers, s * {block_size} + 1, {block_size})")
    full_blocks_sum = sum_array(f"slice(strides, 1, int(i div {block_size}))")
    remainder_sum = sum_array(
        f"slice(numbers, i - i % {block_size} + 1, i % {block_size})"
    )
    return let(
        numbers=numbers,
        strides=f"transform(sequence(0, int(size(numbers) div {block_size})), s -> {block_sum})",
        result=f"transform(numbers, (number, i) -> {full_blocks_sum} + {remainder_sum})",
    )


def vector_sum(vectors: str, dimension: int) -> str:
    """Sum an array of vectors in double precision; an empty array yields the zero vector."""
    merge_fn = "(so_far, next) -> zip_with(so_far, next, (a, b) -> a + b)"
    return f"aggregate({vectors}, array_repeat(0D, {dimension}), {merge_fn})"


def vector_norm(vector: str) -> str:
    return f"sqrt(aggregate({vector}, 0D, (so_far, x) -> so_far + x * x))"


def euclidean_distance(left: str, right: str) -> str:
    return vector_norm(f"zip_with({left}, {right}, (a, b) -> a - b)")


def divide_vector(vector: str, divisor: str) -> str:
    return let(divisor=divisor, result=f"transform({vector}, x -> x / divisor)")


def unit_vector(vector: str) -> str:
    """L2-normalise a vector; the zero vector is unchanged."""
    scaled = divide_vector("unscaled", f"greatest({vector_norm('unscaled')}, 1e-300)")
    return let(unscaled=vector, result=scaled)


def softmax(logits: str) -> str:
    """Compute the softmax, subtracting the maximum logit to avoid overflow."""
    return let(
        logits=logits,
        powers="transform(logits, x -> exp(x - array_max(logits)))",
        result=divide_vector("powers", "aggregate(powers, 0D, (a, b) -> a + b)"),
    )


def max_map_entry(scores: str) -> str:
    """Return struct(key, value) for a map's maximum value (first on ties), or null if none."""
    position = (
        f"int(array_position(map_values({scores}), array_max(map_values({scores}))))"
    )
    return f"get(map_entries({scores}), {position} - 1)"


def majority_vote(labels: str) -> str:
    """Return struct(label, votes) for an array's most frequent value (smallest on ties)."""
    sort_key = (
        "choice -> struct(size(array_remove(ballots, choice)) AS against, choice)"
    )
    return let(
        ballots=labels,
        best=f"array_min(transform(array_distinct(ballots), {sort_key}))",
        result="struct(best.choice AS label, size(ballots) - best.against AS votes)",
    )
