SELECT period, market, channel, leads, online_lead_share FROM attributed
