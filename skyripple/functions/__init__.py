"""Column expressions: each takes column names (or SQL expressions) and returns a Column.

Formulas are written as SQL strings because products have hundreds of columns. Building a formula
with the Column API costs one JVM call per operator, about 30 times slower than parsing it once.
"""
