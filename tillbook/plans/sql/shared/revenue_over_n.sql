((((revenue * 200)::HUGEINT + n) // nullif(2 * n, 0))::BIGINT * 0.01)::DECIMAL(20,2)
