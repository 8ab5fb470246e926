"""Helpers for inspecting physical plans."""


def get_plan_nodes(df):
    """Yield all nodes of a DataFrame's physical plan in its current state of execution."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))


def get_exchanged_columns(df):
    """Return the names of all columns that are shuffled or broadcast."""
    exchanges = (
        node for node in get_plan_nodes(df) if node.nodeName().endswith("Exchange")
    )
    return {name for node in exchanges for name in node.schema().fieldNames()}


def count_scanned_rows(df):
    """Return the number of Parquet rows scanned by an already collected DataFrame."""
    scans = (
        node
        for node in get_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    return sum(node.metrics().apply("numOutputRows").value() for node in scans)
