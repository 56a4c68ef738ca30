"""Column-expression helpers: JavaScript-compatible text handling, money, time, keys, status maps."""
