"""Synthetic test data and pure Python reference implementations of the operators."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names the operators use internally, which may also appear in a caller's table.
CONFLICTING_COLUMNS = "node group row blob score leaks secrets n_tokens text_hash id doc part kept".split()


def generate_text(seed, num_words, vocab_size=50_000):
    """Generate random words, so that texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(num_words))


def edited(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows):
    """Create a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    rows = [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
    extra_fields = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(rows, f"doc_id long, text string{extra_fields}")


def get_table_rows(tables_dir, name, *columns):
    table = pq.read_table(f"{tables_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sorted_rows(rows):
    """Return rows as sorted tuples for order-independent comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InArrow|InPandas", plan))


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def shingles_of(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def expected_near_duplicates(rows, threshold_pct):
    shingles = {doc_id: shingles_of(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingles.items(), 2)
        if threshold_pct * max(len(left), len(right))
        <= 100 * min(len(left), len(right))
        and (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    component = find_connected_components(shingles, edges)
    return [(n, len(shingles[n]), component[n], component[n] == n) for n, _ in rows]
