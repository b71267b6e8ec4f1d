(sign(sum(duration::DECIMAL(18, 2)))
    * (((200 * abs(sum(duration::DECIMAL(18, 2))))::HUGEINT + count(duration)) // (2 * nullif(count(duration), 0)))
)::DOUBLE / 100
