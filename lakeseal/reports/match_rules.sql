SELECT manifest, rule_id, bucket, object_key, wins FROM matches
