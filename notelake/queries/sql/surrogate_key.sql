-- The first 64 bits of the MD5 of the row's natural_key, as a signed number.
(('0x' || md5(natural_key)[:16])::UBIGINT::BIT)::BIGINT
