"""Expressions composed of Spark built-in functions and evaluated in the JVM.

Most modules operate on Columns. `arrays` and `similarity` take and return Spark SQL strings,
because they nest inside each other's lambdas; wrap their results in `expr` to get a Column.
"""
