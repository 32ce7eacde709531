-- Non-buyer and buyer segment flags per campaign.
SELECT id, campaign_name,
    COALESCE(contains(lower(campaign_name), 'nobuy'), false) AS is_nobuy,
    COALESCE(contains(lower(campaign_name), 'isbuy'), false) AS is_isbuy
FROM campaigns
