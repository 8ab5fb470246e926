SELECT loser.rule_id, winner.rule_id AS winning_rule_id, count(*) AS objects,
       sum(loser.size)::BIGINT AS bytes,
       bool_or(loser.rule_label != winner.rule_label OR loser.rule_version != winner.rule_version)
           AS other_key,
       loser.rule_id NOT IN (SELECT rule_id FROM matches WHERE manifest = 'rotation' AND wins)
           AS fully_overridden
FROM matches loser JOIN matches winner USING (manifest, version_id)
WHERE manifest = 'rotation' AND winner.wins AND NOT loser.wins
GROUP BY loser.rule_id, winner.rule_id
