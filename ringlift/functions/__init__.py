"""Row-level SQL expression builders.

Every helper takes and returns Spark SQL expression strings for use in `selectExpr`, `where` or `expr`.
A scorecard or rule set has hundreds of terms; as a string it needs one JVM call instead of one
per term, and still goes through normal code generation.
"""
