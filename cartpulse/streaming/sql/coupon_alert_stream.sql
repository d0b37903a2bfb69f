-- uses: action_messages as actions, coupon_alerts
SELECT * FROM coupon_alerts
