SELECT poll_seq, date FROM (${observations})
