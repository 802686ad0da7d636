-- The CRC-32 of each id as text, bit by bit. 3988292384 is its reflected polynomial, and 4294967295 has all bits set.
SELECT doc_id, xor(4294967295, list_reduce(
    flatten([[((ascii(digit) >> place) & 1)::BIGINT FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda state, next_bit: xor(state >> 1, (xor(state, next_bit) & 1) * 3988292384),
    4294967295
)) AS checksum
FROM (SELECT DISTINCT doc_id FROM documents)
