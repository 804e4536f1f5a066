-- The cleaned features packed into one list in model order.
SELECT flow_uid,
       [CAST(CASE WHEN isfinite(TRY_CAST(bwd_pkt_len_min AS FLOAT)) THEN TRY_CAST(bwd_pkt_len_min AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(subflow_fwd_byts AS FLOAT)) THEN TRY_CAST(subflow_fwd_byts AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(totlen_fwd_pkts AS FLOAT)) THEN TRY_CAST(totlen_fwd_pkts AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(fwd_pkt_len_mean AS FLOAT)) THEN TRY_CAST(fwd_pkt_len_mean AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(bwd_pkt_len_std AS FLOAT)) THEN TRY_CAST(bwd_pkt_len_std AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(flow_iat_mean AS FLOAT)) THEN TRY_CAST(flow_iat_mean AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(fwd_iat_min AS FLOAT)) THEN TRY_CAST(fwd_iat_min AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(flow_duration AS FLOAT)) THEN TRY_CAST(flow_duration AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(flow_iat_std AS FLOAT)) THEN TRY_CAST(flow_iat_std AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(active_min AS FLOAT)) THEN TRY_CAST(active_min AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(active_mean AS FLOAT)) THEN TRY_CAST(active_mean AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(bwd_iat_mean AS FLOAT)) THEN TRY_CAST(bwd_iat_mean AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(fwd_iat_mean AS FLOAT)) THEN TRY_CAST(fwd_iat_mean AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(init_fwd_win_byts AS FLOAT)) THEN TRY_CAST(init_fwd_win_byts AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(fwd_psh_flags AS FLOAT)) THEN TRY_CAST(fwd_psh_flags AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(syn_flag_cnt AS FLOAT)) THEN TRY_CAST(syn_flag_cnt AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(fwd_pkts_per_s AS FLOAT)) THEN TRY_CAST(fwd_pkts_per_s AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(init_bwd_win_byts AS FLOAT)) THEN TRY_CAST(init_bwd_win_byts AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(bwd_pkts_per_s AS FLOAT)) THEN TRY_CAST(bwd_pkts_per_s AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(psh_flag_cnt AS FLOAT)) THEN TRY_CAST(psh_flag_cnt AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE),
         CAST(CASE WHEN isfinite(TRY_CAST(pkt_size_avg AS FLOAT)) THEN TRY_CAST(pkt_size_avg AS FLOAT) ELSE CAST(0 AS FLOAT) END AS DOUBLE)] AS features
FROM labelled_flows
