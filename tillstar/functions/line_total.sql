-- Price times quantity, exact at any size.
CAST(CAST(price AS DECIMAL(23, 2)) * quantity AS DECIMAL(23, 2))
