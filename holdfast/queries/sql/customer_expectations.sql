WITH members AS (
    SELECT party_id, coalesce('household ' || household_id, 'alone ' || party_id) AS home
    FROM parties
), verdicts AS (
    SELECT party_id, [
        ('TWO_MEMBERS', (SELECT count(*) = 2 FROM members WHERE home = m.home)),
        ('HAS_AUTO', party_id IN (SELECT party_id FROM policies WHERE line_of_business = 'AUTO')),
        ('NO_HOME',
         party_id NOT IN (SELECT party_id FROM policies WHERE line_of_business = 'HOME')),
        ('ONE_POLICY', (SELECT count(*) = 1 FROM policies WHERE party_id = m.party_id)),
        ('OPEN_CLAIM', party_id IN (SELECT party_id FROM claims WHERE claim_status = 'OPEN')),
        ('NOT_AT_FAULT',
         party_id IN (SELECT party_id FROM claims WHERE fault_indicator = 'NOT_AT_FAULT')),
        ('THREE_CALLS',
         (SELECT count(*) = 3 FROM interactions WHERE party_id = m.party_id AND channel = 'PHONE')),
        ('FOUR_VISITS',
         (SELECT count(*) = 4 FROM interactions WHERE party_id = m.party_id AND channel = 'WEB')),
        ('HAS_QUOTE', EXISTS (SELECT 1 FROM premium_quotes WHERE party_id = m.party_id)),
        ('CHEAPER_QUOTE', party_id IN (
            SELECT party_id FROM policies JOIN premium_quotes USING (party_id)
            WHERE quoted_premium < premium_amount
        )),
        ('HOUSEHOLD_NO_HOME', home NOT IN (
            SELECT home FROM members JOIN policies USING (party_id) WHERE line_of_business = 'HOME'
        ))
    ] AS checks
    FROM members m
)
SELECT party_id, len([c FOR c IN checks IF c[2]])::INT AS checks_passed,
       [c[1] FOR c IN checks IF NOT c[2]] AS failed_checks
FROM verdicts
