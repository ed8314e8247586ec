SELECT DISTINCT * FROM cases
