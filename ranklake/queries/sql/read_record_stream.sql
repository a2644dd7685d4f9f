SELECT sequence_no, recordid, partition_key, arrival_ts, data_b64 FROM stream_records
