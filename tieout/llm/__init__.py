from tieout.operators import listed_keys as listed_keys
